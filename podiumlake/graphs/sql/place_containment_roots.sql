WITH RECURSIVE links AS (
    SELECT wikidata_id_lugar AS child, wikidata_id_ubicado_en AS parent FROM silver_lugar WHERE parent IS NOT NULL
), rooted (id, root_id, hops) AS (
    SELECT id, id, 0
    FROM (
        SELECT wikidata_id_lugar AS id FROM silver_lugar UNION SELECT parent FROM links EXCEPT SELECT child FROM links
    )
    UNION ALL
    SELECT child, root_id, hops + 1 FROM rooted JOIN links ON parent = id
)
SELECT wikidata_id_lugar, root_id, hops, root_id IS NULL AS looped
FROM silver_lugar LEFT JOIN rooted ON id = wikidata_id_lugar
