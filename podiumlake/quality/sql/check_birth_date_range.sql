SELECT wikidata_id_atleta, nombre, fecha_nacimiento,
    CASE
        WHEN year(fecha_nacimiento) < 1900 THEN 'too_early'
        WHEN year(fecha_nacimiento) > 2008 THEN 'too_late'
    END AS problem
FROM silver_atleta
WHERE problem IS NOT NULL
