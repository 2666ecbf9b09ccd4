WITH names AS (
    SELECT column_name FROM (SELECT count(COLUMNS(*)) FROM medal_source)
    UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
), tallies AS (
    SELECT *, value NOT IN ('NA', '') AS is_real FROM names LEFT JOIN source_values USING (column_name)
)
SELECT column_name,
    ifnull(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    ifnull(sum(copies) FILTER (value = 'NA'), 0)::BIGINT AS na_rows,
    ifnull(sum(copies) FILTER (value = ''), 0)::BIGINT AS empty_rows,
    ifnull(sum(copies) FILTER (is_real), 0)::BIGINT AS value_rows,
    count(*) FILTER (is_real) AS distinct_values,
    (max(length(value)) FILTER (is_real))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (is_real) AS top_value,
    ifnull(max(copies) FILTER (is_real), 0) AS top_rows
FROM tallies
GROUP BY ALL
