-- The source rows together with the rows of all changes that are not deletes.
SELECT * FROM medal_source
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, file_id, load_date, changed_at, change_type) FROM medal_feed WHERE change_type <> 'delete'
