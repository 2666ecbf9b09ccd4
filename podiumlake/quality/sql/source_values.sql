-- How often each value, null included, stands in each source column.
SELECT column_name, value, count(*) AS copies
FROM medal_source UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
