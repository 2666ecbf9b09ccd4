-- Stated the slow way: the whole merge is repeated for every day.
WITH nights AS (SELECT list(DISTINCT load_date) FROM medal_feed), winners AS (
    SELECT DISTINCT ON (night, medalist_wikidata_id, event_wikidata_id) *
    FROM (SELECT *, unnest((FROM nights)) AS night FROM keyed_changes)
    WHERE load_date <= night
    ORDER BY night, medalist_wikidata_id, event_wikidata_id, changed_at DESC, change_id DESC
), merged AS (
    SELECT * FROM (SELECT *, unnest((FROM nights)) AS night FROM medal_source)
    ANTI JOIN winners USING (night, medalist_wikidata_id, event_wikidata_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_type <> 'delete'
)
SELECT night AS load_date, if(country_medal_wikidata_id <> 'NA', country_medal_wikidata_id, 'N/A') AS id_pais,
    count(*) AS total_medallas, count(*) FILTER (medal = 'gold') AS medallas_oro,
    count(*) FILTER (medal = 'silver') AS medallas_plata, count(*) FILTER (medal = 'bronze') AS medallas_bronce
FROM merged
WHERE medalist_name IS NOT NULL AND medal IN ('gold', 'silver', 'bronze')
    AND medalist_wikidata_id <> 'NA' AND event_wikidata_id <> 'NA'
GROUP BY ALL
