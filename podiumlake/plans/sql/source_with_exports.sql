WITH sent AS (
    SELECT *, coalesce(medalist_wikidata_id <> 'NA' AND event_wikidata_id <> 'NA', false) AS has_key
    FROM (SELECT *, 1 AS sending FROM stage_csv_load UNION ALL SELECT *, 2 FROM reexport_rows)
), last_sent AS (
    SELECT DISTINCT ON (medalist_wikidata_id, event_wikidata_id) * EXCLUDE (sending, has_key)
    FROM sent WHERE has_key
    ORDER BY medalist_wikidata_id, event_wikidata_id, sending DESC, file_name DESC, line_no DESC
), unchanged AS (
    SELECT * EXCLUDE (file_name, line_no) FROM last_sent INTERSECT SELECT * FROM medal_source
)
SELECT *, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no, 'kept' AS outcome
FROM medal_source ANTI JOIN last_sent USING (medalist_wikidata_id, event_wikidata_id)
UNION ALL BY NAME
SELECT * EXCLUDE (sending, has_key), 'keyless' AS outcome FROM sent WHERE NOT has_key
UNION ALL BY NAME
SELECT *, CASE
    WHEN (medalist_wikidata_id, event_wikidata_id) IN (SELECT (medalist_wikidata_id, event_wikidata_id) FROM unchanged)
        THEN 'repeated'
    WHEN (medalist_wikidata_id, event_wikidata_id) IN (SELECT (medalist_wikidata_id, event_wikidata_id) FROM medal_source)
        THEN 'corrected'
    ELSE 'added'
END AS outcome
FROM last_sent
