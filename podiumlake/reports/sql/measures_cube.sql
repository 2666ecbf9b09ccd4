SELECT id_pais, nombre_deporte, sexo,
    grouping(id_pais) = 1 AS all_countries, grouping(nombre_deporte) = 1 AS all_sports,
    grouping(sexo) = 1 AS all_sexes, count(*) AS total_medals, count(*) FILTER (tipo_medalla = 'gold') AS gold_medals,
    count(*) FILTER (tipo_medalla = 'silver') AS silver_medals,
    count(*) FILTER (tipo_medalla = 'bronze') AS bronze_medals,
    count(DISTINCT id_atleta) AS unique_athletes, total_medals / unique_athletes AS medals_per_athlete,
    avg(edad) AS mean_age
FROM report_facts
GROUP BY CUBE (id_pais, nombre_deporte, sexo)
HAVING count(*) > 0
