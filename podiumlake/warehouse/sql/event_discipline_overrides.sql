WITH current_fixes AS (
    SELECT DISTINCT ON (event_wikidata_id) event_wikidata_id, discipline_wikidata_id AS fixed
    FROM event_fixes ORDER BY event_wikidata_id, fixed_at DESC, fix_id DESC
)
SELECT *, final_discipline IN (SELECT wikidata_id_disciplina FROM silver_disciplina) AS discipline_known
FROM (
    SELECT DISTINCT wikidata_id_evento, wikidata_id_disciplina AS source_discipline,
        ifnull(fixed, wikidata_id_disciplina) AS final_discipline, fixed IS NOT NULL AS overridden
    FROM silver_evento LEFT JOIN current_fixes ON event_wikidata_id = wikidata_id_evento
)
