SELECT CASE WHEN brand_name IS NOT NULL AND brand_name <> '' THEN 'Branded' ELSE 'Generic/Unbranded' END AS drug_type,
       CAST(count(*) AS BIGINT) AS shortage_count,
       (CASE WHEN (count(age_iso)) > 0 THEN CAST(sign(sum(age_iso)) * ((abs(sum(age_iso)) * 20 + (count(age_iso))) // (2 * (count(age_iso)))) AS DOUBLE) / CAST(10 AS DOUBLE) END) AS avg_days_active
FROM e_plus WHERE is_cur AND initial_posting_date IS NOT NULL GROUP BY 1
