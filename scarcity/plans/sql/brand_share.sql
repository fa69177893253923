SELECT t.drug_type, CAST(coalesce(c.n, 0) AS BIGINT) AS shortage_count,
       coalesce((CASE WHEN ((SELECT count(*) FROM e_plus WHERE is_cur)) > 0 THEN CAST(sign(coalesce(c.n, 0) * 100) * ((abs(coalesce(c.n, 0) * 100) * 20 + ((SELECT count(*) FROM e_plus WHERE is_cur))) // (2 * ((SELECT count(*) FROM e_plus WHERE is_cur)))) AS DOUBLE) / CAST(10 AS DOUBLE) END), 0.0) AS share_pct
FROM (VALUES ('Branded Drug'), ('Generic/Unbranded')) t(drug_type)
LEFT JOIN (SELECT CASE WHEN brand_name IS NOT NULL AND brand_name <> '' THEN 'Branded Drug' ELSE 'Generic/Unbranded' END AS drug_type,
                  count(*) AS n
           FROM e_plus WHERE is_cur GROUP BY 1) c ON t.drug_type = c.drug_type
