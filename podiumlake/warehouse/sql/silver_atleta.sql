SELECT DISTINCT ON (wikidata_id_atleta) * FROM (
    SELECT medalist_wikidata_id, medalist_name, medalist_link, born_on, sex_or_gender, place_of_birth_wikidata_id
    FROM typed_rows
) AS candidates (wikidata_id_atleta, nombre, enlace, fecha_nacimiento, sexo, wikidata_id_lugar)
ORDER BY wikidata_id_atleta, fecha_nacimiento, nombre, enlace, sexo, wikidata_id_lugar
