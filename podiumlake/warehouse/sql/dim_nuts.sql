WITH RECURSIVE chains (chain) AS (
    SELECT [node] FROM silver_region_nuts AS node WHERE nivel = 3
    UNION ALL
    SELECT list_append(chain, node)
    FROM chains LEFT JOIN silver_region_nuts AS node ON node.id_nuts = chain[-1].id_nuts_padre
    WHERE len(chain) < 4
)
SELECT chain[1].id_nuts AS id_nuts3, chain[1].nombre AS nombre_nuts3,
    chain[1].poblacion AS poblacion_nuts3, chain[1].pib AS pib_nuts3,
    chain[2].id_nuts AS id_nuts2, chain[2].nombre AS nombre_nuts2,
    chain[2].poblacion AS poblacion_nuts2, chain[2].pib AS pib_nuts2,
    chain[3].id_nuts AS id_nuts1, chain[3].nombre AS nombre_nuts1,
    chain[4].id_nuts AS id_nuts0, chain[4].nombre AS nombre_nuts0
FROM chains
WHERE len(chain) = 4
