SELECT file_name, line_no, line_text,
    CASE
        WHEN header IS NULL THEN 'no_header'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) < len(header) THEN 'too_few_fields'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
    END AS reason
FROM parsed_lines
WHERE reason IS NOT NULL
