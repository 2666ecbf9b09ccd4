SELECT ['day', 'month', 'quarter', 'year', 'all'][1 + bit_count(grouping(year_no, quarter_no, month_no, day_no))]
    AS grain,
    year_no, quarter_no, month_no, day_no, count(*) AS total_medals,
    count(*) FILTER (tipo_medalla = 'gold') AS gold_medals, count(DISTINCT id_atleta) AS unique_athletes
FROM fact_medalla JOIN birth_calendar ON calendar_date = fecha_nacimiento
GROUP BY ROLLUP (year_no, quarter_no, month_no, day_no)
HAVING count(*) > 0
