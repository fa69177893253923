SELECT company_name, products_with_shortages, total_ndc_portfolio,
       (CASE WHEN (total_ndc_portfolio) > 0 THEN CAST(sign(products_with_shortages * 100) * ((abs(products_with_shortages * 100) * 200 + (total_ndc_portfolio)) // (2 * (total_ndc_portfolio))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS shortage_rate_percent
FROM (SELECT s.company_name, s.products_with_shortages,
             CAST(coalesce(p.portfolio, 0) AS BIGINT) AS total_ndc_portfolio
      FROM (SELECT company_key, min(company_name) AS company_name,
                   CAST(count(DISTINCT product_ndc) AS BIGINT) AS products_with_shortages
            FROM e_plus WHERE is_cur AND company_name IS NOT NULL GROUP BY company_key) s
      LEFT JOIN (SELECT t.company_key, count(DISTINCT p.product_ndc) AS portfolio
FROM (SELECT DISTINCT company_key, lower(manufacturer) AS labeler_key FROM e_plus
      WHERE is_cur AND company_name IS NOT NULL AND manufacturer IS NOT NULL) t
JOIN raw_ndc p ON lower(p.labeler_name) = t.labeler_key AND p.product_ndc IS NOT NULL
GROUP BY t.company_key) p ON s.company_key = p.company_key)
WHERE total_ndc_portfolio >= 5
ORDER BY products_with_shortages DESC, company_name ASC
LIMIT 20
