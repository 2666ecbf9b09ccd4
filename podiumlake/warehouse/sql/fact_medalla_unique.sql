SELECT DISTINCT ON (id_atleta, id_evento)
    id_medalla, tipo_medalla, id_atleta, nombre AS nombre_atleta, fecha_nacimiento, id_pais, id_delegacion, id_evento,
    nombre_evento, nombre_disciplina, nombre_deporte, id_nuts3, id_nuts2, id_nuts1, id_nuts0
FROM silver_medalla AS medals (id_medalla, id_atleta, id_evento, id_delegacion, id_pais, tipo_medalla)
JOIN dim_atleta USING (id_atleta)
JOIN dim_evento USING (id_evento)
LEFT JOIN dim_nuts ON id_nuts3 = id_nuts3_nacimiento
ORDER BY id_atleta, id_evento,
    list_position(['gold', 'silver', 'bronze'], tipo_medalla), id_pais = 'N/A', id_delegacion, id_pais,
    id_disciplina = 'N/A', nombre_evento, enlace_evento, id_disciplina, nombre_disciplina, id_deporte, nombre_deporte,
    id_nuts0, id_nuts1, id_nuts2
