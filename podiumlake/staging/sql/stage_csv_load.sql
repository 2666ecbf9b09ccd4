-- The empty source table lends its column names, each of which picks its field through the header.
WITH names AS (SELECT alias(COLUMNS(empty.*)) FROM (SELECT 1) LEFT JOIN medal_source AS empty ON false)
SELECT file_name, line_no, fields[list_position(header, COLUMNS(names.*))]
FROM parsed_lines JOIN names ON len(fields) = len(header)
