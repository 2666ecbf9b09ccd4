SELECT * EXCLUDE (place, area)
FROM silver_atleta AS athletes (id_atleta, nombre, enlace, fecha_nacimiento, sexo, place)
LEFT JOIN silver_lugar
    AS places (place, lugar_nacimiento, area, region_nacimiento, lat_nacimiento, lon_nacimiento, id_nuts3_nacimiento)
    USING (place)
