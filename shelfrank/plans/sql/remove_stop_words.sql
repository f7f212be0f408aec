-- Tokens without stop words, per occurrence.
WITH :tokens
SELECT file_name, line_no, tokens FROM kept
