WITH entities (entity, id_column, attributes) AS (VALUES
    ('country', 'country_medal_wikidata_id',
        ['country_medal', 'country_medal_code2', 'country_medal_code3', 'country_medal_ioc_country_code']),
    ('delegation', 'delegation_wikidata_id', ['delegation_name', 'delegation_link', 'country_medal_wikidata_id']),
    ('event', 'event_wikidata_id', ['event_name', 'event_link', 'event_part_of_wikidata_id']),
    ('athlete', 'medalist_wikidata_id',
        ['medalist_name', 'date_of_birth', 'sex_or_gender', 'place_of_birth_wikidata_id']),
    ('place', 'place_of_birth_wikidata_id', ['place_of_birth', 'lat', 'lon', 'nuts3_id']),
    ('region', 'nuts3_id', ['nuts3_name', 'nuts2_id'])
), cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_no, nullif(COLUMNS(*), 'NA') FROM admitted_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
), tallies AS (
    SELECT entity, ids.value AS entity_id, attribute AS column_name, cells.value, count(*) AS copies
    FROM (SELECT *, unnest(attributes) AS attribute FROM entities)
    JOIN cells AS ids ON ids.column_name = id_column AND ids.value IS NOT NULL
    JOIN cells ON cells.row_no = ids.row_no AND cells.column_name = attribute
    GROUP BY ALL
)
SELECT entity, entity_id, column_name, count(*) AS variants, sum(copies)::BIGINT AS row_count,
    (sum(copies) - max(copies))::BIGINT AS minority_rows
FROM tallies
GROUP BY ALL
HAVING variants > 1
