SELECT * FROM raw_ndc_packaging k
WHERE product_ndc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_ndc p WHERE p.product_ndc = k.product_ndc)
