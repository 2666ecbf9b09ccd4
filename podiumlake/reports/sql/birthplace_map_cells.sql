SELECT cell_degrees, (floor(lat_nacimiento / cell_degrees) * cell_degrees)::INT AS south,
    (floor(lon_nacimiento / cell_degrees) * cell_degrees)::INT AS west, count(*) AS total_medals,
    count(*) FILTER (tipo_medalla = 'gold') AS gold_medals, count(DISTINCT id_atleta) AS unique_athletes,
    avg(lat_nacimiento) AS mean_lat, avg(lon_nacimiento) AS mean_lon
FROM (SELECT *, unnest([1, 4, 16]) AS cell_degrees FROM fact_medalla_wide)
WHERE abs(lat_nacimiento) <= 90 AND abs(lon_nacimiento) <= 180
GROUP BY ALL
