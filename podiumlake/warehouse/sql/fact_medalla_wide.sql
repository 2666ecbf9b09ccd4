SELECT id_medalla, tipo_medalla, id_atleta, nombre_atleta, fecha_nacimiento, id_pais, id_delegacion, id_evento,
    nombre_evento, nombre_disciplina, nombre_deporte, id_nuts3, id_nuts2, id_nuts1, id_nuts0,
    sexo, lugar_nacimiento, region_nacimiento, lat_nacimiento, lon_nacimiento,
    nombre_pais, codigo_iso2_pais, codigo_iso3_pais, codigo_coi_pais,
    (SELECT min(nombre) FROM silver_delegacion WHERE wikidata_id_delegacion = id_delegacion) AS nombre_delegacion,
    nombre_nuts3, nombre_nuts2, nombre_nuts1, nombre_nuts0 AS nombre_pais_nuts
FROM silver_medalla AS medals (id_medalla, id_atleta, id_evento, id_delegacion, id_pais, tipo_medalla)
JOIN dim_atleta AS athletes (id_atleta, nombre_atleta) USING (id_atleta)
JOIN dim_evento USING (id_evento)
JOIN dim_pais AS countries (id_pais, nombre_pais, codigo_iso2_pais, codigo_iso3_pais, codigo_coi_pais) USING (id_pais)
LEFT JOIN dim_nuts ON id_nuts3 = id_nuts3_nacimiento
