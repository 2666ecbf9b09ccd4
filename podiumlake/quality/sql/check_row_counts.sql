SELECT pairs.*, parent.row_count AS parent_rows, child.row_count AS table_rows,
    abs(parent_rows - table_rows) AS diferencia, diferencia = 0 AS passed
FROM (VALUES ('silver_medalla', 'bronze_accepted'), ('fact_medalla', 'silver_medalla'))
    AS pairs (table_name, parent_table)
JOIN warehouse_full_refresh AS child ON child.table_name = pairs.table_name
JOIN warehouse_full_refresh AS parent ON parent.table_name = parent_table
