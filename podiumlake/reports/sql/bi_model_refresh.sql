SELECT id_medalla, tipo_medalla, id_atleta, id_pais, id_evento, id_nuts3, fecha_nacimiento, edad, grupo_edad
FROM report_facts
