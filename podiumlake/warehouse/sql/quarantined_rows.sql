-- The rejected bronze table without its load time.
SELECT * FROM judged_rows WHERE rejection_reason <> ''
