-- Every change once, with where it goes.
SELECT DISTINCT *,
    CASE
        WHEN change_type = 'delete' THEN 'withdrawn'
        WHEN medalist_name IS NOT NULL AND medal IN ('gold', 'silver', 'bronze') THEN 'accepted'
        ELSE 'rejected'
    END AS route
FROM medal_feed
