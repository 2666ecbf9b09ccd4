SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY item) AS sort_no
FROM (
    SELECT 'discipline' AS list_name, nombre_disciplina AS item FROM fact_medalla
    UNION SELECT 'athlete', nombre_atleta FROM fact_medalla
)
