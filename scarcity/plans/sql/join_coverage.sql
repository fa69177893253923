SELECT 'ndc_join_coverage' AS metric, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(product_ndc) AS BIGINT) AS joined_rows,
       CAST(count(*) - count(product_ndc) AS BIGINT) AS unjoined_rows,
       (CASE WHEN (count(*)) > 0 THEN CAST(sign(count(product_ndc) * 100) * ((abs(count(product_ndc) * 100) * 200 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS join_success_pct
FROM e_plus
