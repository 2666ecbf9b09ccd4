WITH RECURSIVE links AS (
    SELECT DISTINCT id_nuts AS child, id_nuts_padre AS parent FROM silver_region_nuts WHERE parent IS NOT NULL
), paths (path) AS (
    SELECT DISTINCT [id_nuts] FROM silver_region_nuts
    UNION ALL
    SELECT list_append(path, parent) FROM paths JOIN links ON child = path[-1] WHERE parent NOT IN path
)
SELECT *, ancestor_id NOT IN (SELECT child FROM links) AS ancestor_is_root
FROM (SELECT path[1] AS id_nuts, path[-1] AS ancestor_id, min(len(path) - 1)::INT AS hops FROM paths GROUP BY ALL)
