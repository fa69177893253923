SELECT product_type, CAST(count(*) AS BIGINT) AS shortage_count,
       CAST(count(DISTINCT company_key) AS BIGINT) AS manufacturers
FROM e_plus WHERE is_cur AND product_type IS NOT NULL GROUP BY product_type
