SELECT min(company_name) AS company_name,
       CAST(count(DISTINCT package_ndc) AS BIGINT) AS current_affected_packages,
       CAST(count(DISTINCT product_ndc) AS BIGINT) AS current_affected_products
FROM e_plus WHERE is_cur AND company_name IS NOT NULL GROUP BY company_key
