SELECT * FROM (
    VALUES ('N/A', 'Disciplina Desconocida', 'N/A')
    UNION ALL (
        SELECT DISTINCT ON (id) event_part_of_wikidata_id AS id, event_part_of, sport_wikidata_id
        FROM typed_rows WHERE id IS NOT NULL ORDER BY id, event_part_of, sport_wikidata_id
    )
) AS members (wikidata_id_disciplina, nombre, wikidata_id_deporte)
