-- The source after all changes.
SELECT * EXCLUDE (change_id) FROM feed_merge_source
