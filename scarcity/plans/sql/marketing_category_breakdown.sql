SELECT marketing_category, CAST(count(*) AS BIGINT) AS shortage_count,
       CAST(count(DISTINCT company_key) AS BIGINT) AS manufacturers,
       CAST(count(DISTINCT product_ndc) AS BIGINT) AS products
FROM e_plus WHERE is_cur AND marketing_category IS NOT NULL GROUP BY marketing_category
