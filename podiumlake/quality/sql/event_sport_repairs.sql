WITH named_sports AS (
    SELECT event_wikidata_id AS id_evento,
        list_filter(
            [sport_wikidata_id, event_sport_wikidata_id, event_part_of_sport_wikidata_id], lambda id: id <> ''
        )[1] AS repaired_sport,
        count(*) AS votes
    FROM typed_rows
    GROUP BY ALL
), commonest AS (
    SELECT DISTINCT ON (id_evento) *
    FROM named_sports
    WHERE repaired_sport IS NOT NULL
    ORDER BY id_evento, votes DESC, repaired_sport
)
SELECT DISTINCT id_evento, repaired_sport, ifnull(votes, 0) AS supporting_rows
FROM dim_evento LEFT JOIN commonest USING (id_evento)
WHERE ifnull(id_deporte, 'N/A') = 'N/A'
