SELECT DISTINCT id_nuts, nivel, id_nuts_padre, id_nuts[:-2] AS repaired_parent,
    EXISTS (
        SELECT 1 FROM silver_region_nuts AS above
        WHERE above.id_nuts = region.id_nuts[:-2] AND above.nivel = region.nivel - 1
    ) AS parent_known
FROM silver_region_nuts AS region
WHERE nivel > 0 AND id_nuts_padre IS DISTINCT FROM id_nuts[:-2]
