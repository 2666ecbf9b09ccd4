WITH declared (table_name, column_name, parent_table, severity) AS (VALUES
    ('silver_delegacion', 'wikidata_id_pais', 'silver_pais', 'error'),
    ('silver_disciplina', 'wikidata_id_deporte', 'silver_deporte', 'error'),
    ('silver_evento', 'wikidata_id_disciplina', 'silver_disciplina', 'error'),
    ('silver_region_nuts', 'id_nuts_padre', 'silver_region_nuts', 'warn'),
    ('silver_atleta', 'wikidata_id_lugar', 'silver_lugar', 'error'),
    ('silver_medalla', 'wikidata_id_atleta', 'silver_atleta', 'error'),
    ('silver_medalla', 'wikidata_id_evento', 'silver_evento', 'error'),
    ('silver_medalla', 'wikidata_id_delegacion', 'silver_delegacion', 'error'),
    ('silver_medalla', 'wikidata_id_pais', 'silver_pais', 'error'),
    ('fact_medalla', 'id_atleta', 'dim_atleta', 'error'),
    ('fact_medalla', 'id_pais', 'dim_pais', 'error'),
    ('fact_medalla', 'id_evento', 'dim_evento', 'error'),
    ('fact_medalla', 'id_nuts3', 'dim_nuts', 'warn')
), children AS (
    SELECT declared.*, fields ->> column_name AS key_value FROM declared LEFT JOIN warehouse_rows USING (table_name)
)
SELECT table_name, column_name, parent_table, severity, count(key_value) AS checked_rows,
    count(key_value) - count(found) AS failures
FROM children
LEFT JOIN (SELECT DISTINCT table_name AS parent_table, key_value, true AS found FROM table_keys)
    USING (parent_table, key_value)
GROUP BY ALL
