-- Cleaned lines lower-cased and split on white space.
WITH :tokens
SELECT file_name, line_no, tokens FROM tokenized
