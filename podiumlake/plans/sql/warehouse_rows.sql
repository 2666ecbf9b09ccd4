-- Every row of the source and the warehouse as JSON, so that checks can name tables and columns as data.
SELECT 'medal_source' AS table_name, to_json(t) AS fields FROM medal_source AS t
UNION ALL SELECT 'bronze_accepted', to_json(t) FROM (SELECT *, now() AS _loaded_at FROM admitted_rows) AS t
UNION ALL SELECT 'bronze_rejected', to_json(t) FROM (SELECT *, now() AS _loaded_at FROM quarantined_rows) AS t
UNION ALL SELECT 'silver_pais', to_json(t) FROM silver_pais AS t
UNION ALL SELECT 'silver_delegacion', to_json(t) FROM silver_delegacion AS t
UNION ALL SELECT 'silver_deporte', to_json(t) FROM silver_deporte AS t
UNION ALL SELECT 'silver_disciplina', to_json(t) FROM silver_disciplina AS t
UNION ALL SELECT 'silver_evento', to_json(t) FROM silver_evento AS t
UNION ALL SELECT 'silver_region_nuts', to_json(t) FROM silver_region_nuts AS t
UNION ALL SELECT 'silver_lugar', to_json(t) FROM silver_lugar AS t
UNION ALL SELECT 'silver_atleta', to_json(t) FROM silver_atleta AS t
UNION ALL SELECT 'silver_medalla', to_json(t) FROM silver_medalla AS t
UNION ALL SELECT 'dim_pais', to_json(t) FROM dim_pais AS t
UNION ALL SELECT 'dim_atleta', to_json(t) FROM dim_atleta AS t
UNION ALL SELECT 'dim_evento', to_json(t) FROM dim_evento AS t
UNION ALL SELECT 'dim_nuts', to_json(t) FROM dim_nuts AS t
UNION ALL SELECT 'fact_medalla', to_json(t) FROM fact_medalla AS t
