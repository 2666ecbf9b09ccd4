SELECT * FROM (
    SELECT delegation_wikidata_id AS id, delegation_name, delegation_link, country_medal_wikidata_id
    FROM typed_rows WHERE id IS NOT NULL GROUP BY ALL
) AS members (wikidata_id_delegacion, nombre, enlace, wikidata_id_pais)
