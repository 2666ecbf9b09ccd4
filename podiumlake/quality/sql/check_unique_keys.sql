SELECT table_name, key_column AS column_name, key_value, NULL AS second_value, count(*) AS occurrences
FROM table_keys GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'silver_medalla', 'wikidata_id_atleta,wikidata_id_evento', wikidata_id_atleta, wikidata_id_evento, count(*)
FROM silver_medalla GROUP BY ALL HAVING count(*) > 1
