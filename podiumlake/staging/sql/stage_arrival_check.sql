WITH arrivals AS (
    SELECT dataset, load_date, file_id, min(arrived_at) AS arrived_at FROM stage_files GROUP BY ALL
), expected AS (
    SELECT dataset,
        unnest((SELECT generate_series(min(load_date), max(load_date), INTERVAL 1 DAY) FROM stage_files))::DATE
            AS load_date
    FROM (SELECT DISTINCT dataset FROM stage_files)
)
SELECT dataset, load_date, count(file_id) AS files,
    count(*) FILTER (arrived_at > load_date + 1 + TIME '02:10:00') AS late_files, max(arrived_at) AS last_arrival,
    CASE WHEN files = 0 THEN 'missing' WHEN late_files > 0 THEN 'late' ELSE 'complete' END AS status
FROM expected LEFT JOIN arrivals USING (dataset, load_date)
GROUP BY dataset, load_date
