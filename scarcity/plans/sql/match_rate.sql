SELECT metric, count, (CASE WHEN (total) > 0 THEN CAST(sign(count * 100) * ((abs(count * 100) * 200 + (total)) // (2 * (total))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS percentage
FROM (SELECT 'Total Shortage Records' AS metric, CAST(count(*) AS BIGINT) AS count, count(*) AS total FROM e_plus
      UNION ALL
      SELECT 'Matched with NDC Data', CAST(count(product_ndc) AS BIGINT), count(*) FROM e_plus
      UNION ALL
      SELECT 'Unmatched (No NDC Found)', CAST(count(*) - count(product_ndc) AS BIGINT), count(*) FROM e_plus)
