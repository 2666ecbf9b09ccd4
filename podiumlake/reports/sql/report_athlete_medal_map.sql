SELECT nombre_atleta, count(*) FILTER (tipo_medalla = 'gold') AS gold_medals,
    count(*) FILTER (tipo_medalla = 'silver') AS silver_medals,
    count(*) FILTER (tipo_medalla = 'bronze') AS bronze_medals,
    count(*) AS total_medals, avg(lat_nacimiento) FILTER (nth = 1) AS mean_lat,
    avg(lon_nacimiento) FILTER (nth = 1) AS mean_lon
FROM (SELECT *, row_number() OVER (PARTITION BY id_atleta) AS nth FROM fact_medalla_wide)
GROUP BY ALL
