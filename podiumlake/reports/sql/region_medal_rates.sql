SELECT *, if(poblacion > 0, total_medals * 1e6 / poblacion, NULL) AS medals_per_million,
    if(pib > 0, total_medals * 1e3 / pib, NULL) AS medals_per_billion_gdp
FROM (
    SELECT nivel, id_nuts, count(*) AS total_medals, count(*) FILTER (tipo_medalla = 'gold') AS gold_medals,
        count(DISTINCT id_atleta) AS unique_athletes
    FROM (
        SELECT *, unnest([0, 1, 2, 3]) AS nivel, unnest([id_nuts0, id_nuts1, id_nuts2, id_nuts3]) AS id_nuts
        FROM fact_medalla
    )
    WHERE id_nuts IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT nivel, id_nuts, max(poblacion) AS poblacion, max(pib) AS pib FROM silver_region_nuts GROUP BY ALL)
    USING (nivel, id_nuts)
