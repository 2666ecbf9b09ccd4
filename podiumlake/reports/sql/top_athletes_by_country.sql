SELECT id_pais,
    row_number() OVER (PARTITION BY id_pais
        ORDER BY gold_medals DESC, silver_medals DESC, bronze_medals DESC, id_atleta)
        AS rank_no,
    * EXCLUDE (id_pais)
FROM (
    SELECT id_pais, id_atleta, nombre_atleta, count(DISTINCT id_evento) FILTER (tipo_medalla = 'gold') AS gold_medals,
        count(DISTINCT id_evento) FILTER (tipo_medalla = 'silver') AS silver_medals,
        count(DISTINCT id_evento) FILTER (tipo_medalla = 'bronze') AS bronze_medals
    FROM fact_medalla
    WHERE id_pais <> 'N/A'
    GROUP BY ALL
)
QUALIFY rank_no <= 10
