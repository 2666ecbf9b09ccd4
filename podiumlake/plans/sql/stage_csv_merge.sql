SELECT source_with_exports.*, coalesce(medals, 0) AS fact_rows
FROM source_with_exports
LEFT JOIN (SELECT id_atleta, id_evento, count(*) AS medals FROM ({fact_medalla over source_with_exports}) GROUP BY ALL)
    ON id_atleta = medalist_wikidata_id AND id_evento = event_wikidata_id
