WITH days AS (
    SELECT DISTINCT ON (wikidata_id_pais, valid_from)
        country_medal_wikidata_id AS wikidata_id_pais, changed_at::DATE AS valid_from,
        [nullif(value, 'NA') FOR value IN
            [country_medal, country_medal_code2, country_medal_code3, country_medal_ioc_country_code]] AS state
    FROM medal_feed
    WHERE change_type <> 'delete' AND country_medal_wikidata_id <> 'NA'
    ORDER BY wikidata_id_pais, valid_from, changed_at DESC, change_id DESC
), starts AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY wikidata_id_pais ORDER BY valid_from)
)
SELECT wikidata_id_pais, valid_from,
    lead(valid_from) OVER (PARTITION BY wikidata_id_pais ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    state[1] AS nombre, state[2] AS codigo_iso2, state[3] AS codigo_iso3, state[4] AS codigo_coi
FROM starts
