SELECT layer, table_name, count(fields) AS row_count
FROM table_lineage LEFT JOIN warehouse_rows USING (table_name)
GROUP BY ALL
