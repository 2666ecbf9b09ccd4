SELECT ids[nivel + 1] AS id_nuts, nivel, names[nivel + 1] AS nombre, ids[nivel] AS id_nuts_padre,
    max(inhabitants[nivel + 1]) AS poblacion, max(gdp[nivel + 1]) AS pib
FROM (
    SELECT unnest([0, 1, 2, 3]) AS nivel,
        [nuts0_id, nuts1_id, nuts2_id, nuts3_id] AS ids,
        [nuts0_name, nuts1_name, nuts2_name, nuts3_name] AS names,
        [NULL, NULL, nuts2_population_number, nuts3_population_number] AS inhabitants,
        [NULL, NULL, nuts2_gdp_number, nuts3_gdp_number] AS gdp
    FROM typed_rows
)
WHERE id_nuts IS NOT NULL
GROUP BY ALL
