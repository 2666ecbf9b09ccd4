WITH used_ids AS (
    SELECT column_name, raw_id, count(*) AS row_count
    FROM admitted_rows UNPIVOT (raw_id FOR column_name IN (
        medalist_wikidata_id, delegation_wikidata_id, country_medal_wikidata_id, place_of_birth_wikidata_id,
        event_wikidata_id, event_part_of_wikidata_id, sport_wikidata_id
    ))
    WHERE raw_id <> 'NA'
    GROUP BY ALL
), proposals AS (
    SELECT *, string_split(trim(raw_id, ' '), '/')[-1] AS ending,
        if(regexp_full_match(ending, '[Qq]?\d+'), 'Q' || ltrim(ending, 'Qq'), NULL) AS repaired_id
    FROM used_ids
    WHERE NOT regexp_full_match(raw_id, 'Q\d+')
)
SELECT proposals.* EXCLUDE (ending), used_ids.raw_id IS NOT NULL AS already_in_use
FROM proposals
LEFT JOIN used_ids ON used_ids.column_name = proposals.column_name AND used_ids.raw_id = repaired_id
