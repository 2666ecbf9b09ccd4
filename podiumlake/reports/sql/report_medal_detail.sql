SELECT *,
    row_number() OVER (ORDER BY nombre_atleta, tipo_medalla, nombre_deporte, nombre_evento, country_name) AS sort_no
FROM (SELECT DISTINCT nombre_atleta, tipo_medalla, nombre_deporte, nombre_evento, country_name FROM report_facts)
