WITH members (table_name, key_value, dimension_rows, medals) AS (
    SELECT 'dim_pais', id_pais, count(*), (SELECT count(*) FROM silver_medalla WHERE wikidata_id_pais = id_pais)
    FROM dim_pais GROUP BY id_pais
    UNION ALL
    SELECT 'dim_evento', id_evento, count(*), (SELECT count(*) FROM silver_medalla WHERE wikidata_id_evento = id_evento)
    FROM dim_evento GROUP BY id_evento
    UNION ALL
    SELECT 'dim_nuts', id_nuts3, count(*), (
        SELECT count(*) FROM silver_medalla JOIN dim_atleta ON id_atleta = wikidata_id_atleta
        WHERE id_nuts3_nacimiento = id_nuts3
    )
    FROM dim_nuts GROUP BY id_nuts3
)
SELECT *, medals * (dimension_rows - 1) AS extra_rows FROM members WHERE dimension_rows > 1
