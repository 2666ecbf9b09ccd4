SELECT id_medalla, tipo_medalla, id_atleta, nombre_atleta, fecha_nacimiento, id_pais, id_delegacion, id_evento,
    nombre_evento, nombre_disciplina, nombre_deporte, id_nuts3, id_nuts2, id_nuts1, id_nuts0
FROM fact_medalla_wide
