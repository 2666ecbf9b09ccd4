-- The wide fact with the age, the age band and the one name by which reports show the country.
SELECT *, (2024 - year(fecha_nacimiento))::INT AS edad,
    nullif(array_to_string(
        [if(bound < 0, '-', '') || printf('%02d', abs(bound)::INT)
            FOR bound IN [floor(edad / 5) * 5, floor(edad / 5) * 5 + 4]],
        '-'), '') AS grupo_edad
FROM fact_medalla_wide
JOIN (SELECT id_pais, min(nombre) AS country_name FROM dim_pais GROUP BY ALL) USING (id_pais)
