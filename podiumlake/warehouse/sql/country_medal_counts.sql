-- The medals of each country that has any.
SELECT wikidata_id_pais AS id_pais, count(*) AS total_medallas, count(*) FILTER (tipo = 'gold') AS medallas_oro,
    count(*) FILTER (tipo = 'silver') AS medallas_plata, count(*) FILTER (tipo = 'bronze') AS medallas_bronce
FROM silver_medalla
GROUP BY ALL
