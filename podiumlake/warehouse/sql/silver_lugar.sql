SELECT DISTINCT ON (wikidata_id_lugar) * FROM (
    SELECT place_of_birth_wikidata_id AS id, place_of_birth, place_of_birth_located_in_wikidata_id,
        place_of_birth_located_in, lat_number, lon_number, nuts3_id
    FROM typed_rows WHERE id IS NOT NULL
) AS candidates (wikidata_id_lugar, nombre, wikidata_id_ubicado_en, nombre_ubicado_en, latitud, longitud, id_nuts3)
ORDER BY wikidata_id_lugar, latitud, nombre, wikidata_id_ubicado_en, nombre_ubicado_en, longitud, id_nuts3
