SELECT wikidata_id_evento, count(*) FILTER ('gold' IN held) AS gold_athletes,
    count(*) FILTER ('silver' IN held) AS silver_athletes, count(*) FILTER ('bronze' IN held) AS bronze_athletes,
    count(*) FILTER (len(held) > 1) AS conflicting_athletes
FROM (SELECT wikidata_id_evento, wikidata_id_atleta, list(DISTINCT tipo) AS held FROM silver_medalla GROUP BY ALL)
GROUP BY ALL
HAVING 0 IN (gold_athletes, silver_athletes, bronze_athletes) OR conflicting_athletes > 0
