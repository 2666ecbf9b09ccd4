SELECT * FROM (
    SELECT md5(format('{}|{}', medalist_wikidata_id, event_wikidata_id)) AS id, medalist_wikidata_id,
        event_wikidata_id, delegation_wikidata_id, ifnull(country_medal_wikidata_id, 'N/A'), medal
    FROM typed_rows WHERE id IS NOT NULL
) AS medals (id_medalla, wikidata_id_atleta, wikidata_id_evento, wikidata_id_delegacion, wikidata_id_pais, tipo)
