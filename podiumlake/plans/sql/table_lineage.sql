-- Each table with its layer, its key and the tables that it is built from.
SELECT * FROM (VALUES
    ('bronze_accepted', 'bronze', NULL, []),
    ('bronze_rejected', 'bronze', NULL, []),
    ('silver_pais', 'silver', 'wikidata_id_pais', ['bronze_accepted']),
    ('silver_delegacion', 'silver', 'wikidata_id_delegacion', ['bronze_accepted']),
    ('silver_deporte', 'silver', 'wikidata_id_deporte', ['bronze_accepted']),
    ('silver_disciplina', 'silver', 'wikidata_id_disciplina', ['bronze_accepted']),
    ('silver_evento', 'silver', 'wikidata_id_evento', ['bronze_accepted']),
    ('silver_region_nuts', 'silver', 'id_nuts', ['bronze_accepted']),
    ('silver_lugar', 'silver', 'wikidata_id_lugar', ['bronze_accepted']),
    ('silver_atleta', 'silver', 'wikidata_id_atleta', ['bronze_accepted']),
    ('silver_medalla', 'silver', 'id_medalla', ['bronze_accepted', 'silver_pais']),
    ('dim_pais', 'gold', 'id_pais', ['silver_pais', 'silver_medalla']),
    ('dim_atleta', 'gold', 'id_atleta', ['silver_atleta', 'silver_lugar']),
    ('dim_evento', 'gold', 'id_evento', ['silver_evento', 'silver_disciplina', 'silver_deporte']),
    ('dim_nuts', 'gold', 'id_nuts3', ['silver_region_nuts']),
    ('fact_medalla', 'gold', 'id_medalla', ['silver_medalla', 'dim_pais', 'dim_atleta', 'dim_evento', 'dim_nuts'])
) AS tables (table_name, layer, key_column, parents)
