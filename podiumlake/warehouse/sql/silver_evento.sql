WITH set_by_hand (event_wikidata_id, discipline) AS (VALUES ('Q128645552', 'Q109317225'))
SELECT * FROM (
    SELECT event_wikidata_id AS id, event_name, event_link,
        coalesce(discipline, if(event_part_of_wikidata_id <> '', event_part_of_wikidata_id, 'N/A'))
    FROM typed_rows LEFT JOIN set_by_hand USING (event_wikidata_id) WHERE id IS NOT NULL GROUP BY ALL
) AS members (wikidata_id_evento, nombre, enlace, wikidata_id_disciplina)
