SELECT count(*) AS total_medals, count(*) FILTER (tipo_medalla = 'gold') AS gold_medals,
    count(*) FILTER (tipo_medalla = 'silver') AS silver_medals,
    count(*) FILTER (tipo_medalla = 'bronze') AS bronze_medals,
    count(*) FILTER (sexo = 'female') AS female_medals, count(*) FILTER (sexo = 'male') AS male_medals,
    count(DISTINCT id_atleta) AS unique_athletes, count(DISTINCT [nombre_deporte]) AS unique_sports,
    (SELECT count(DISTINCT [nombre]) FROM dim_pais) AS countries,
    female_medals / greatest(total_medals, 1) AS female_share, gold_medals / greatest(total_medals, 1) AS gold_share,
    total_medals / greatest(unique_athletes, 1) AS medals_per_athlete,
    avg(edad) AS mean_age, avg(ifnull(edad, 2024)) AS mean_age_blank_as_zero
FROM report_facts
