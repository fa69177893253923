SELECT product_ndc, CAST(count(*) AS BIGINT) AS package_count FROM raw_ndc_packaging
GROUP BY product_ndc ORDER BY package_count DESC, product_ndc NULLS FIRST LIMIT 5
