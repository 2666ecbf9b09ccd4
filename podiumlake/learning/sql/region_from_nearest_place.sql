-- Stated the slow way: each place is compared with all donors in its band of latitude.
WITH located AS (
    SELECT wikidata_id_lugar AS id, latitud AS lat, longitud AS lon, id_nuts3
    FROM silver_lugar
    WHERE abs(latitud) <= 90 AND abs(longitud) <= 180
), near AS (
    SELECT DISTINCT ON (place.id) place.id, donor.id AS donor_id, donor.id_nuts3,
        2 * 6371 * asin(sqrt(least(1, sin(radians(donor.lat - place.lat) / 2) ** 2
            + cos(radians(place.lat)) * cos(radians(donor.lat))
                * sin(radians(donor.lon - place.lon) / 2) ** 2))) AS distance_km
    FROM located AS place JOIN located AS donor ON donor.lat BETWEEN place.lat - 0.23 AND place.lat + 0.23
    WHERE place.id_nuts3 IS NULL AND donor.id_nuts3 IS NOT NULL AND distance_km <= 25
    ORDER BY place.id, distance_km::DECIMAL(18, 9), donor.id
)
SELECT id AS wikidata_id_lugar, near.* EXCLUDE (id)
FROM located LEFT JOIN near USING (id)
WHERE located.id_nuts3 IS NULL
