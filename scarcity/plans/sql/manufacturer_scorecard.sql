SELECT s.company_name, s.notices, s.current_notices, s.affected_packages, s.affected_products,
       s.current_shortage_packages,
       CAST(coalesce(p.portfolio, 0) AS BIGINT) AS total_ndc_portfolio,
       (CASE WHEN (coalesce(p.portfolio, 0)) > 0 THEN CAST(sign(s.current_products * 100) * ((abs(s.current_products * 100) * 200 + (coalesce(p.portfolio, 0))) // (2 * (coalesce(p.portfolio, 0)))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS shortage_rate_percent,
       s.avg_days_active, s.longest_active_days
FROM (SELECT company_key, min(company_name) AS company_name,
             CAST(count(*) AS BIGINT) AS notices,
             CAST(count(*) FILTER (WHERE is_cur) AS BIGINT) AS current_notices,
             CAST(count(DISTINCT package_ndc) AS BIGINT) AS affected_packages,
             CAST(count(DISTINCT product_ndc) AS BIGINT) AS affected_products,
             CAST(count(DISTINCT CASE WHEN is_cur THEN package_ndc END) AS BIGINT) AS current_shortage_packages,
             count(DISTINCT CASE WHEN is_cur THEN product_ndc END) AS current_products,
             (CASE WHEN (count(CASE WHEN is_cur THEN age END)) > 0 THEN CAST(sign(sum(CASE WHEN is_cur THEN age END)) * ((abs(sum(CASE WHEN is_cur THEN age END)) * 2 + (count(CASE WHEN is_cur THEN age END))) // (2 * (count(CASE WHEN is_cur THEN age END)))) AS DOUBLE) / CAST(1 AS DOUBLE) END) AS avg_days_active,
             CAST(max(CASE WHEN is_cur THEN age END) AS BIGINT) AS longest_active_days
      FROM e_plus WHERE company_name IS NOT NULL GROUP BY company_key) s
LEFT JOIN (SELECT t.company_key, count(DISTINCT p.product_ndc) AS portfolio
FROM (SELECT DISTINCT company_key, lower(manufacturer) AS labeler_key FROM e_plus
      WHERE is_cur AND company_name IS NOT NULL AND manufacturer IS NOT NULL) t
JOIN raw_ndc p ON lower(p.labeler_name) = t.labeler_key AND p.product_ndc IS NOT NULL
GROUP BY t.company_key) p ON s.company_key = p.company_key
