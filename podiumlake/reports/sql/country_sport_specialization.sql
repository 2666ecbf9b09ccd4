SELECT *, total_medals / sum(total_medals) OVER (PARTITION BY id_pais) AS share_of_country,
    total_medals / sum(total_medals) OVER sport AS share_of_sport,
    share_of_country * sum(total_medals) OVER () / sum(total_medals) OVER sport AS specialization,
    rank() OVER (sport ORDER BY total_medals DESC) AS sport_rank
FROM (
    SELECT id_pais, nombre_deporte, count(*) AS total_medals
    FROM fact_medalla
    WHERE id_pais <> 'N/A' AND nombre_deporte <> 'Deporte Desconocido'
    GROUP BY ALL
)
WINDOW sport AS (PARTITION BY nombre_deporte)
