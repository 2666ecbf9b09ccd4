SELECT rejection_reason, count(*) AS rejected_rows, count(recovered) AS recovered_rows,
    count(*) - count(recovered) AS remaining_rows, max(recovered) AS recovered_medal
FROM (
    SELECT rejection_reason,
        translate(trim(medal, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS repaired,
        if(medalist_name IS NOT NULL AND repaired IN ('gold', 'silver', 'bronze'), repaired, NULL) AS recovered
    FROM quarantined_rows
)
GROUP BY ALL
