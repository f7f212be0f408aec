-- The 10,000 most frequent terms, ties by term.
WITH :tokens
SELECT term_index, term, frequency FROM vocab
