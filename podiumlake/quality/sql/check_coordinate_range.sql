SELECT wikidata_id_lugar, latitud, longitud FROM silver_lugar WHERE abs(latitud) > 90 OR abs(longitud) > 180
