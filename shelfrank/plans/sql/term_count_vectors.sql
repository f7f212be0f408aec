-- Vocabulary-term counts per document.
WITH :tokens
SELECT file_name, line_no, term_index, count FROM counts
