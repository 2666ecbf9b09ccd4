SELECT change_id, file_id, load_date, route, if(route = 'rejected', rejection_reason, NULL) AS rejection_reason
FROM ({judged_rows over routed_changes})
