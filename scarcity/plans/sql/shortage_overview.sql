SELECT CAST(count(*) AS BIGINT) AS total_shortages,
       CAST(count(DISTINCT company_key) AS BIGINT) AS affected_manufacturers,
       CAST(count(DISTINCT product_ndc) AS BIGINT) AS affected_products,
       CAST(count(*) FILTER (WHERE is_cur) AS BIGINT) AS current_shortages
FROM e_plus
