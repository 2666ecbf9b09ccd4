SELECT parent_table, member_id, count(DISTINCT change_id) AS changes, min(load_date) AS first_load_date
FROM (
    SELECT change_id, load_date,
        'silver_' || unnest(['atleta', 'evento', 'delegacion', 'pais', 'lugar']) AS parent_table,
        unnest([medalist_wikidata_id, event_wikidata_id, delegation_wikidata_id, country_medal_wikidata_id,
            place_of_birth_wikidata_id]) AS member_id
    FROM medal_feed
    WHERE change_type <> 'delete'
)
ANTI JOIN table_keys ON table_name = parent_table AND key_value = member_id
WHERE member_id <> 'NA'
GROUP BY ALL
