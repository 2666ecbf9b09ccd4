SELECT nombre_deporte, count(*) AS total_medals, row_number() OVER (ORDER BY count(*) DESC, nombre_deporte) AS sort_no
FROM fact_medalla
GROUP BY nombre_deporte
