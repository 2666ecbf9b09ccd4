SELECT *, fact_rows - silver_rows AS fanout_rows
FROM (
    SELECT *,
        (SELECT count(*) FROM silver_medalla WHERE wikidata_id_pais = raw.id_pais) AS silver_rows,
        (SELECT count(*) - count(DISTINCT id_medalla) FROM silver_medalla WHERE wikidata_id_pais = raw.id_pais)
            AS repeated_rows,
        (SELECT count(*) FROM fact_medalla WHERE id_pais = raw.id_pais) AS fact_rows
    FROM (
        SELECT if(country_medal_wikidata_id <> 'NA', country_medal_wikidata_id, 'N/A') AS id_pais,
            count(*) AS source_rows, count(*) FILTER (rejection_reason <> '') AS rejected_rows,
            count(*) FILTER (rejection_reason = ''
                AND (medalist_wikidata_id <> 'NA' AND event_wikidata_id <> 'NA') IS NOT true)
                AS keyless_rows
        FROM judged_rows
        GROUP BY ALL
    ) AS raw
)
