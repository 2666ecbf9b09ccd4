SELECT column_name, raw_value, count(*) AS row_count
FROM (
    SELECT unnest(['date_of_birth', 'lat', 'lon', 'nuts2_population', 'nuts3_population', 'nuts2_gdp', 'nuts3_gdp'])
            AS column_name,
        to_json(typed) AS fields
    FROM (SELECT *, born_on AS date_of_birth_number FROM typed_rows) AS typed
), LATERAL (SELECT fields ->> column_name AS raw_value)
WHERE raw_value IS NOT NULL AND (fields ->> (column_name || '_number')) IS NULL
GROUP BY ALL
