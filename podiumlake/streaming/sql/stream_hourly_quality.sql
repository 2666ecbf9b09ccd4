SELECT date_trunc('hour', changed_at) AS hour_start, sum(copies)::BIGINT AS deliveries, count(*) AS changes,
    count(*) FILTER (route = 'withdrawn') AS deletes, count(*) FILTER (load_date > changed_at::DATE) AS late_changes,
    count(*) FILTER (route = 'rejected') AS rejected,
    if(changes > deletes, rejected / (changes - deletes), 0) AS reject_rate
FROM routed_changes JOIN (SELECT change_id, count(*) AS copies FROM medal_feed GROUP BY ALL) USING (change_id)
GROUP BY hour_start
