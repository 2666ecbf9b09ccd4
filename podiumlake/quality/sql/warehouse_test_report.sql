WITH unique_checks (table_name, column_name) AS (
    SELECT table_name, key_column FROM table_lineage WHERE key_column IS NOT NULL
    UNION ALL VALUES ('silver_medalla', 'wikidata_id_atleta,wikidata_id_evento')
), results (check_kind, table_name, column_name, severity, failures) AS (
    SELECT 'not_null', table_name, column_name, severity, failures FROM check_not_null
    UNION ALL SELECT 'accepted_values', table_name, column_name, severity, failures FROM check_accepted_values
    UNION ALL SELECT 'relationships', table_name, column_name, severity, failures FROM check_relationships
    UNION ALL SELECT 'unique', table_name, column_name, 'error', count(key_value)
        FROM unique_checks LEFT JOIN check_unique_keys USING (table_name, column_name) GROUP BY ALL
    UNION ALL SELECT 'id_format', tabla, '', 'error', count(id)
        FROM (SELECT 'silver_' || unnest(['pais', 'deporte', 'disciplina', 'evento', 'atleta']) AS tabla)
        LEFT JOIN check_id_format USING (tabla) GROUP BY ALL
    UNION ALL SELECT 'birth_date_range', 'silver_atleta', '', 'warn', count(*) FROM check_birth_date_range
    UNION ALL SELECT 'coordinate_range', 'silver_lugar', '', 'error', count(*) FROM check_coordinate_range
    UNION ALL SELECT 'country_totals', 'dim_pais', '', 'error', count(*) FROM check_country_totals WHERE NOT consistent
    UNION ALL SELECT 'row_count', table_name, '', 'error', if(passed, 0, 1) FROM check_row_counts
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM results
