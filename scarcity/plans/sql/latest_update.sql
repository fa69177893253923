SELECT 'latest_update_date' AS metric, max(update_date) AS most_recent_update FROM e_plus
