SELECT *, rank() OVER (ORDER BY medallas_oro DESC, medallas_plata DESC, medallas_bronce DESC) AS medal_rank,
    rank() OVER (ORDER BY gold_places DESC, silver_places DESC, bronze_places DESC) AS place_rank
FROM (
    SELECT id_pais, min(nombre) AS nombre, medallas_oro, medallas_plata, medallas_bronce,
        count(DISTINCT wikidata_id_evento) FILTER (tipo = 'gold') AS gold_places,
        count(DISTINCT wikidata_id_evento) FILTER (tipo = 'silver') AS silver_places,
        count(DISTINCT wikidata_id_evento) FILTER (tipo = 'bronze') AS bronze_places
    FROM dim_pais LEFT JOIN silver_medalla ON wikidata_id_pais = id_pais
    WHERE id_pais <> 'N/A'
    GROUP BY ALL
)
