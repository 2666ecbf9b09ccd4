SELECT country_name, nombre_deporte, count(*) AS total_medals, count(DISTINCT id_atleta) AS unique_athletes,
    count(*) FILTER (tipo_medalla = 'gold') / count(*) AS gold_share,
    count(*) FILTER (sexo = 'female') / count(*) AS female_share, avg(edad) AS mean_age
FROM report_facts
WHERE id_pais <> 'N/A'
GROUP BY ALL
