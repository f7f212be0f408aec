stop AS (
  -- Spark's 181 English stop words, then the 26 extra punctuation-like tokens.
  SELECT [
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself',
    'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its',
    'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this',
    'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has',
    'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or',
    'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between',
    'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in',
    'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when',
    'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some',
    'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can',
    'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll',
    'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s',
    'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t',
    'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t',
    'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t',
    'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s',
    'when''s', 'where''s', 'who''s', 'why''s', 'would', '<', '''s', '—', 'c', '–', '/', '=', '+', '>',
    '-', ',', '.', ':', ';', '?', '(', ')', '[', ']', '!', '@', '#', '%', '$', '*', '~'
  ] AS words
),
cleaned AS (SELECT file_name, line_no, regexp_replace(text, '(\d+\.[ ])|([ ]((\d+\.)?)\d+[ ])|([ ][a-zA-Z0-9]{1,2}[ ])', '', 'g') AS clean_text FROM corpus_lines),
tokenized AS (
  SELECT file_name, line_no,
         list_filter(regexp_split_to_array(lower(full_case), '[ \t\n\x0B\f\r]+'), lambda t: t <> '') AS tokens
    -- Lower case as Unicode states it in full: a dotted I keeps its dot, a Greek word ends with its own s.
    FROM (SELECT *, regexp_replace(replace(clean_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g') AS full_case FROM cleaned)
),
kept AS (
  SELECT file_name, line_no, list_filter(tokens, lambda t: NOT list_contains(words, lower(t))) AS tokens
    FROM tokenized, stop
),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY frequency DESC, term) - 1 AS INTEGER) AS term_index, term, frequency
    FROM (SELECT term, count(*) AS frequency FROM (SELECT unnest(tokens) AS term FROM kept) GROUP BY term
          ORDER BY frequency DESC, term LIMIT 10000)
),
counts AS (
  SELECT k.file_name, k.line_no, v.term_index, count(*) AS count
    FROM (SELECT file_name, line_no, unnest(tokens) AS term FROM kept) k JOIN vocab v USING (term)
   GROUP BY ALL
)
