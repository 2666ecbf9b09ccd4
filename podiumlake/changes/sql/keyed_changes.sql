-- The deliveries that name both an athlete and an event.
SELECT * FROM medal_feed WHERE medalist_wikidata_id <> 'NA' AND event_wikidata_id <> 'NA'
