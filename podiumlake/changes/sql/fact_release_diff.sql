SELECT id_medalla, CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS difference,
    old_rows, new_rows, rows_only_old, rows_only_new
FROM (
    SELECT id_medalla, count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
        count(*) FILTER (side = 'only old') AS rows_only_old, count(*) FILTER (side = 'only new') AS rows_only_new
    FROM (
        SELECT id_medalla, 'old' AS side FROM fact_medalla
        UNION ALL SELECT id_medalla, 'new' FROM fact_incremental_refresh
        UNION ALL SELECT id_medalla, 'only old' FROM (FROM fact_medalla EXCEPT ALL FROM fact_incremental_refresh)
        UNION ALL SELECT id_medalla, 'only new' FROM (FROM fact_incremental_refresh EXCEPT ALL FROM fact_medalla)
    )
    GROUP BY ALL
)
WHERE rows_only_old + rows_only_new > 0
