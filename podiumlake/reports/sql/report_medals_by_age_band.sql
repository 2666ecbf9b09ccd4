SELECT grupo_edad, count(*) AS total_medals, row_number() OVER (ORDER BY grupo_edad) AS sort_no
FROM report_facts
WHERE grupo_edad <> '2020-2024'
GROUP BY grupo_edad
