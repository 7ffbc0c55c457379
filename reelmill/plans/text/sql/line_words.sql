-- Every occurrence of a word in the text lines.
SELECT file_name, unnest(regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x{85}\pZ]+')) AS word FROM text_lines
