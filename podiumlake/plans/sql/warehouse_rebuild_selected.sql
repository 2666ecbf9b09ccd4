WITH chosen AS (
    SELECT selection, table_name
    FROM (SELECT *, unnest(['silver', 'gold', 'silver_lugar']) AS selection FROM table_lineage)
    WHERE selection IN (layer, table_name)
), rebuilt AS (
    SELECT * FROM chosen
    UNION SELECT selection, below.table_name FROM chosen JOIN table_ancestors AS below ON ancestor = chosen.table_name
)
SELECT selection, table_name, if(rebuilt.table_name IS NULL, 'kept', 'rebuilt') AS outcome, row_count
FROM (SELECT *, unnest(['silver', 'gold', 'silver_lugar']) AS selection FROM warehouse_full_refresh)
LEFT JOIN rebuilt USING (selection, table_name)
