WITH RECURSIVE entries AS (
    SELECT wikidata_id_atleta AS athlete, wikidata_id_evento AS event,
        if(wikidata_id_delegacion IS NULL, athlete,
            min(athlete) OVER (PARTITION BY event, wikidata_id_delegacion, tipo))
            AS teammate
    FROM silver_medalla
    WHERE athlete <> ''
), links (athlete, teammate) AS (
    SELECT athlete, teammate FROM entries UNION SELECT teammate, athlete FROM entries
), smallest (athlete, squad_id) USING KEY (athlete) AS (
    SELECT DISTINCT athlete, athlete FROM entries
    UNION ALL
    SELECT teammate, min(smallest.squad_id)
    FROM smallest JOIN links USING (athlete) JOIN recurring.smallest AS known ON known.athlete = teammate
    WHERE smallest.squad_id < known.squad_id
    GROUP BY teammate
)
SELECT athlete AS wikidata_id_atleta, squad_id, squad_size, squad_events
FROM smallest JOIN (
    SELECT squad_id, count(DISTINCT athlete) AS squad_size, count(DISTINCT event) AS squad_events
    FROM smallest JOIN entries USING (athlete)
    GROUP BY ALL
) USING (squad_id)
