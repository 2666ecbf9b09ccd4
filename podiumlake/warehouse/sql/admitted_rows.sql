-- The accepted bronze table without its load time.
SELECT * EXCLUDE (rejection_reason) FROM judged_rows WHERE rejection_reason = ''
