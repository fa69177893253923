SELECT min(min(company_name)) OVER (PARTITION BY company_key) AS company_name, age_band, CAST(count(*) AS BIGINT) AS shortage_count
FROM (SELECT company_key, company_name,
             CASE WHEN age IS NULL THEN 'unknown'
                  WHEN age < 90 THEN 'under 90 days'
                  WHEN age < 365 THEN '90 to 365 days'
                  ELSE 'over 365 days' END AS age_band
      FROM e_plus WHERE is_cur AND company_name IS NOT NULL)
GROUP BY company_key, age_band
