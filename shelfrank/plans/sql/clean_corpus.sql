-- Lines with list numbering, bare numbers and one- or two-character tokens removed.
SELECT file_name, line_no, regexp_replace(text, '(\d+\.[ ])|([ ]((\d+\.)?)\d+[ ])|([ ][a-zA-Z0-9]{1,2}[ ])', '', 'g') AS clean_text FROM corpus_lines
