SELECT 'duplicate_shortage_ids' AS metric, CAST(count(*) AS BIGINT) AS duplicate_count
FROM (SELECT shortage_id FROM e_plus GROUP BY shortage_id HAVING count(*) > 1)
