WITH declared (table_name, columns, severity) AS (
    SELECT table_name, [key_column], 'error' FROM table_lineage WHERE key_column IS NOT NULL
    UNION ALL VALUES
        ('medal_source', ['medalist_name', 'medal'], 'warn'),
        ('bronze_rejected', ['rejection_reason', '_loaded_at'], 'error'),
        ('silver_pais', ['nombre', 'es_pais_conocido'], 'error'),
        ('silver_delegacion', ['wikidata_id_pais'], 'warn'),
        ('silver_deporte', ['nombre'], 'error'),
        ('silver_disciplina', ['wikidata_id_deporte'], 'error'),
        ('silver_evento', ['nombre', 'wikidata_id_disciplina'], 'error'),
        ('silver_region_nuts', ['nivel'], 'error'),
        ('silver_lugar', ['nombre'], 'warn'),
        ('silver_atleta', ['nombre'], 'error'),
        ('silver_medalla',
            ['wikidata_id_atleta', 'wikidata_id_evento', 'wikidata_id_delegacion', 'wikidata_id_pais', 'tipo'],
            'error'),
        ('dim_pais', ['nombre', 'es_pais_conocido'], 'error'),
        ('dim_atleta', ['nombre'], 'error'),
        ('dim_evento', ['nombre_evento'], 'error'),
        ('fact_medalla', ['tipo_medalla', 'id_atleta', 'id_pais', 'id_evento'], 'error')
)
SELECT table_name, column_name, severity, count(fields) AS checked_rows,
    count(fields) - count(fields ->> column_name) AS failures
FROM (SELECT *, unnest(columns) AS column_name FROM declared) LEFT JOIN warehouse_rows USING (table_name)
GROUP BY ALL
