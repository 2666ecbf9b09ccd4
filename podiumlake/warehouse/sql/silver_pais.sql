SELECT * FROM (
    VALUES ('N/A', 'País Desconocido', NULL, NULL, NULL, false)
    UNION ALL
    SELECT country_medal_wikidata_id AS id, country_medal, country_medal_code2, country_medal_code3,
        country_medal_ioc_country_code, true
    FROM typed_rows WHERE id IS NOT NULL GROUP BY ALL
) AS members (wikidata_id_pais, nombre, codigo_iso2, codigo_iso3, codigo_coi, es_pais_conocido)
