SELECT CASE WHEN brand_name IS NOT NULL AND brand_name <> '' THEN 'Branded Drug' ELSE 'Generic/Unbranded' END AS drug_type,
       CAST(count(*) AS BIGINT) AS shortage_count,
       CAST(count(DISTINCT company_key) AS BIGINT) AS manufacturers_affected,
       (CASE WHEN (count(age)) > 0 THEN CAST(sign(sum(age)) * ((abs(sum(age)) * 2 + (count(age))) // (2 * (count(age)))) AS DOUBLE) / CAST(1 AS DOUBLE) END) AS avg_days_in_shortage
FROM e_plus WHERE is_cur AND initial_posting_date IS NOT NULL GROUP BY 1
