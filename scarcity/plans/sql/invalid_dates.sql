SELECT 'invalid_initial_posting_date' AS metric, CAST(count(*) FILTER (WHERE (initial_posting_date IS NOT NULL AND initial_posting_date <> '' AND NOT regexp_full_match(initial_posting_date, '[0-9]{8}'))) AS BIGINT) AS invalid_count FROM e_plus
UNION ALL SELECT 'invalid_update_date', CAST(count(*) FILTER (WHERE (update_date IS NOT NULL AND update_date <> '' AND NOT regexp_full_match(update_date, '[0-9]{8}'))) AS BIGINT) FROM e_plus
