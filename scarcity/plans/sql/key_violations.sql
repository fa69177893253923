SELECT 'raw_ndc' AS table_name, product_ndc AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM raw_ndc GROUP BY product_ndc HAVING product_ndc IS NULL OR count(*) > 1
UNION ALL
SELECT 'raw_ndc_packaging', package_ndc, CAST(count(*) AS BIGINT)
FROM raw_ndc_packaging GROUP BY package_ndc HAVING package_ndc IS NULL OR count(*) > 1
