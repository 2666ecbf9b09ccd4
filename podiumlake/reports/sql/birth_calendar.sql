SELECT calendar_date, year(calendar_date)::INT AS year_no, quarter(calendar_date)::INT AS quarter_no,
    'Qtr ' || quarter_no AS quarter_name, month(calendar_date)::INT AS month_no,
    ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre',
        'diciembre'][month_no] AS month_name,
    day(calendar_date)::INT AS day_no
FROM (
    SELECT unnest(generate_series(
        make_date(min(year(fecha_nacimiento)), 1, 1), make_date(max(year(fecha_nacimiento)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM dim_atleta
)
