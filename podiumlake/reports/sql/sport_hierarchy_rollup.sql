SELECT *, total_medals / sum(total_medals) OVER (
        PARTITION BY grain, if(grain <> 'sport', nombre_deporte, NULL), if(grain = 'event', nombre_disciplina, NULL)
    ) AS parent_share
FROM (
    SELECT ['event', 'discipline', 'sport'][1 + grouping(nombre_disciplina) + grouping(id_evento)] AS grain,
        nombre_deporte, nombre_disciplina, id_evento, count(*) AS total_medals,
        count(DISTINCT id_atleta) AS unique_athletes, count(DISTINCT nullif(id_pais, 'N/A')) AS unique_countries
    FROM fact_medalla
    GROUP BY nombre_deporte, ROLLUP (nombre_disciplina, id_evento)
)
