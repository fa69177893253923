SELECT 'status_distribution' AS metric, min(status) AS status, CAST(count(*) AS BIGINT) AS row_count
FROM e_plus GROUP BY lower(status)
