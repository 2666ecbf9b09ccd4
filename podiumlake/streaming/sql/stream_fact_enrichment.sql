WITH medals AS (
    SELECT change_id, md5(format('{}|{}', medalist_wikidata_id, event_wikidata_id)) AS id_medalla,
        medalist_wikidata_id AS id_atleta, event_wikidata_id AS id_evento,
        if(country_medal_wikidata_id <> 'NA', country_medal_wikidata_id, 'N/A') AS id_pais, medal AS tipo_medalla
    FROM routed_changes
    WHERE route = 'accepted' AND medalist_wikidata_id <> 'NA' AND event_wikidata_id <> 'NA'
)
SELECT *,
    EXISTS (FROM dim_atleta WHERE id_atleta = medals.id_atleta) AS athlete_known,
    EXISTS (FROM dim_evento WHERE id_evento = medals.id_evento) AS event_known,
    EXISTS (FROM dim_pais WHERE id_pais = medals.id_pais) AS country_known,
    (SELECT id_nuts3_nacimiento FROM dim_atleta WHERE id_atleta = medals.id_atleta) AS id_nuts3,
    (SELECT min(nombre_deporte) FROM dim_evento WHERE id_evento = medals.id_evento) AS nombre_deporte,
    (SELECT min(nombre) FROM dim_pais WHERE id_pais = medals.id_pais) AS nombre_pais
FROM medals
