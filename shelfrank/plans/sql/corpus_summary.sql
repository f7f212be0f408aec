-- Documents, vocabulary size, distinct-term total and token total.
WITH :tokens
SELECT (SELECT count(*) FROM corpus_lines) AS documents, (SELECT CAST(count(*) AS INTEGER) FROM vocab) AS vocab_size,
       (SELECT count(*) FROM counts) AS tokens, (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM counts) AS token_total
