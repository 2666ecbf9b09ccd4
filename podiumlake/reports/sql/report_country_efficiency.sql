SELECT *, row_number() OVER (ORDER BY unique_athletes DESC, country_name) AS table_sort_no,
    row_number() OVER (ORDER BY medals_per_athlete DESC, country_name) AS chart_sort_no
FROM (
    SELECT country_name, count(DISTINCT id_atleta) AS unique_athletes, count(*) AS total_medals,
        total_medals / unique_athletes AS medals_per_athlete, avg((tipo_medalla = 'gold')::INT) AS gold_share
    FROM report_facts
    GROUP BY country_name
)
