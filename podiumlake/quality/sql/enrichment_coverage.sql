SELECT id_pais, count(*) AS medals, count(id_nuts3) AS medals_with_region, count(id_nuts3) / count(*) AS region_share,
    count(DISTINCT id_atleta) AS athletes,
    count(DISTINCT id_atleta) FILTER (fecha_nacimiento IS NULL) AS without_birth_date,
    count(DISTINCT id_atleta) FILTER (lugar_nacimiento IS NULL) AS without_place_name,
    count(DISTINCT id_atleta) FILTER (lat_nacimiento IS NULL OR lon_nacimiento IS NULL) AS without_coordinates
FROM fact_medalla_wide
GROUP BY ALL
