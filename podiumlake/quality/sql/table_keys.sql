-- The non-null key of every silver and gold row.
SELECT table_name, key_column, fields ->> key_column AS key_value
FROM table_lineage JOIN warehouse_rows USING (table_name)
WHERE key_value IS NOT NULL
