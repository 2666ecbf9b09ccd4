WITH declared (table_name, column_name, severity, allowed) AS (VALUES
    ('medal_source', 'medal', 'warn', ['gold', 'silver', 'bronze']),
    ('silver_region_nuts', 'nivel', 'error', ['0', '1', '2', '3']),
    ('silver_medalla', 'tipo', 'error', ['gold', 'silver', 'bronze']),
    ('fact_medalla', 'tipo_medalla', 'error', ['gold', 'silver', 'bronze'])
)
SELECT table_name, column_name, severity, count(fields) AS checked_rows, count(DISTINCT bad) AS failures,
    count(bad) AS failing_rows, list_sort(list_distinct(list(bad))) AS bad_values
FROM (
    SELECT *, if(list_contains(allowed, fields ->> column_name), NULL, fields ->> column_name) AS bad
    FROM declared LEFT JOIN warehouse_rows USING (table_name)
)
GROUP BY ALL
