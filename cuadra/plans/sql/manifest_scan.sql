-- Manifest lines after each file's header, with the period of the file name.
SELECT line_id, NULLIF(regexp_extract(file_name, 'cifras_([0-9]{6})', 1), '') AS periodo,
       file_name, line_no, line
FROM manifest_lines WHERE line_no <> 1
