SELECT *, total_medals / sum(total_medals) OVER (PARTITION BY id_pais) AS country_share,
    (SELECT bool_and(codigo_iso2 <> id_nuts0) FROM dim_pais WHERE id_pais = flows.id_pais) AS born_abroad
FROM (
    SELECT id_nuts0, id_pais, count(*) AS total_medals, count(DISTINCT id_atleta) AS unique_athletes
    FROM fact_medalla
    WHERE id_nuts0 IS NOT NULL AND id_pais <> 'N/A'
    GROUP BY ALL
) AS flows
