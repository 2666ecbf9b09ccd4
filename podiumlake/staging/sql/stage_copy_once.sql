WITH announced AS (
    SELECT file_id, count(*) AS notices, max(declared_rows) AS declared_rows FROM stage_files GROUP BY ALL
), delivered AS (
    SELECT file_id, count(*) AS deliveries, count(DISTINCT change_id) AS changes FROM medal_feed GROUP BY ALL
)
SELECT file_id, ifnull(notices, 0) AS notices, declared_rows, ifnull(deliveries, 0) AS delivered_rows,
    if(notices > 0, ifnull(changes, 0), 0) AS loaded_rows,
    CASE
        WHEN announced.notices IS NULL THEN 'waiting'
        WHEN declared_rows IS NULL THEN 'unverified'
        WHEN declared_rows = loaded_rows THEN 'complete'
        ELSE 'mismatch'
    END AS status
FROM announced FULL JOIN delivered USING (file_id)
