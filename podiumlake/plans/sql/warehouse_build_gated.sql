WITH verdicts AS (
    SELECT table_name, row_count, count(*) FILTER (status = 'error') AS errors,
        count(*) FILTER (status = 'warn') AS warnings
    FROM warehouse_full_refresh LEFT JOIN warehouse_test_report USING (table_name)
    GROUP BY ALL
), skipped AS (
    SELECT DISTINCT below.table_name
    FROM verdicts JOIN table_ancestors AS below ON ancestor = verdicts.table_name
    WHERE errors > 0
)
SELECT table_name, if(errors > 0, 'failed', 'passed') AS status, row_count, errors, warnings
FROM verdicts ANTI JOIN skipped USING (table_name)
UNION ALL
SELECT table_name, 'skipped', NULL, NULL, NULL FROM skipped
