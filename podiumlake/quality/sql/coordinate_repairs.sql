WITH points AS (
    SELECT place_of_birth_wikidata_id AS wikidata_id_lugar,
        try_cast(split_part(place_of_birth_coordinates[7:-2], ' ', 2) AS DOUBLE) AS repaired_latitud,
        try_cast(split_part(place_of_birth_coordinates[7:-2], ' ', 1) AS DOUBLE) AS repaired_longitud,
        count(*) AS votes
    FROM admitted_rows
    WHERE regexp_full_match(place_of_birth_coordinates, 'Point\([-+.\deE]+ [-+.\deE]+\)')
    GROUP BY ALL
), commonest AS (
    SELECT DISTINCT ON (wikidata_id_lugar) *
    FROM points
    WHERE abs(repaired_latitud) <= 90 AND abs(repaired_longitud) <= 180
    ORDER BY wikidata_id_lugar, votes DESC, repaired_latitud, repaired_longitud
)
SELECT wikidata_id_lugar, latitud, longitud, repaired_latitud, repaired_longitud, ifnull(votes, 0) AS supporting_rows
FROM silver_lugar LEFT JOIN commonest USING (wikidata_id_lugar)
WHERE (abs(latitud) <= 90 AND abs(longitud) <= 180) IS NOT true
