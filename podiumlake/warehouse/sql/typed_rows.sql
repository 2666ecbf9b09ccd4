-- The accepted rows with the missing marker as null, and a typed copy of each number and of the birth date.
SELECT nullif(COLUMNS(*), 'NA'),
    list_filter(
        [try_cast(regexp_extract(
            COLUMNS('^(lat|lon|nuts._population|nuts._gdp)$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE)],
        lambda number: isfinite(number)
    )[1] AS "\1_number",
    if(ltrim(date_of_birth) LIKE '0000%', NULL,
        try_cast(regexp_extract(date_of_birth, '^ *(\d{4}-\d\d-\d\d)(T| *$)', 1) AS DATE)) AS born_on
FROM admitted_rows
