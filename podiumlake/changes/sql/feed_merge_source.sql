WITH winners AS (
    SELECT DISTINCT ON (medalist_wikidata_id, event_wikidata_id) *
    FROM keyed_changes
    ORDER BY medalist_wikidata_id, event_wikidata_id, changed_at DESC, change_id DESC
)
SELECT * FROM medal_source ANTI JOIN winners USING (medalist_wikidata_id, event_wikidata_id)
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, load_date, changed_at, change_type) FROM winners WHERE change_type <> 'delete'
