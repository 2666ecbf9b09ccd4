SELECT * FROM (
    VALUES ('N/A', 'Deporte Desconocido')
    UNION ALL
    SELECT sport_wikidata_id AS id, sport FROM typed_rows WHERE id IS NOT NULL GROUP BY ALL
) AS members (wikidata_id_deporte, nombre)
