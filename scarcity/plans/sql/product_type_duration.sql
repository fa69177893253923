SELECT product_type, CAST(count(*) AS BIGINT) AS current_shortages,
       CAST(count(DISTINCT company_key) AS BIGINT) AS manufacturers,
       (CASE WHEN (count(age)) > 0 THEN CAST(sign(sum(age)) * ((abs(sum(age)) * 2 + (count(age))) // (2 * (count(age)))) AS DOUBLE) / CAST(1 AS DOUBLE) END) AS avg_days_active,
       CAST(max(age) AS BIGINT) AS longest_active_days
FROM e_plus WHERE is_cur AND product_type IS NOT NULL AND initial_posting_date IS NOT NULL
GROUP BY product_type
