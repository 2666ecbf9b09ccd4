-- Every non-empty data line with its fields and those of its header; null where the quoting is bad.
WITH texts AS (
    SELECT *, regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '') AS text
    FROM stage_lines
), split AS (
    SELECT file_name, line_no, line_text,
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
        if(array_to_string(raw, ',') = text,
            [if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, '')) FOR field IN raw], NULL) AS fields
    FROM texts
    WHERE text <> ''
)
SELECT data.file_name, data.line_no, data.line_text, data.fields, head.fields AS header
FROM split AS data LEFT JOIN split AS head ON head.file_name = data.file_name AND head.line_no = 1
WHERE data.line_no > 1
