-- Stated the slow way: every selection is tested against every fact row.
SELECT selection_id, count(id_medalla) AS total_medals, count(*) FILTER (sexo = 'female') AS female_medals,
    count(*) FILTER (sexo = 'male') AS male_medals, count(DISTINCT id_atleta) AS unique_athletes,
    count(*) FILTER (tipo_medalla = 'gold') / count(*) AS gold_share, avg(edad) AS mean_age,
    any_value(country_count) AS countries
FROM (
    SELECT *, (
        SELECT count(DISTINCT [nombre]) FROM dim_pais WHERE ifnull(len(country_names), 0) = 0 OR nombre IN country_names
    ) AS country_count
    FROM report_selections
)
LEFT JOIN report_facts
    ON (ifnull(len(country_names), 0) = 0 OR country_name IN country_names)
    AND (ifnull(len(sport_names), 0) = 0 OR nombre_deporte IN sport_names)
    AND (ifnull(len(discipline_names), 0) = 0 OR nombre_disciplina IN discipline_names)
    AND (ifnull(len(age_bands), 0) = 0 OR grupo_edad IN age_bands)
    AND (ifnull(len(medal_types), 0) = 0 OR tipo_medalla IN medal_types)
GROUP BY selection_id
