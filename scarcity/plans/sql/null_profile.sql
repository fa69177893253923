SELECT 'product_ndc' AS column_name, avg(CASE WHEN product_ndc IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'generic_name' AS column_name, avg(CASE WHEN generic_name IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'labeler_name' AS column_name, avg(CASE WHEN labeler_name IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'brand_name' AS column_name, avg(CASE WHEN brand_name IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'finished' AS column_name, avg(CASE WHEN finished IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'marketing_category' AS column_name, avg(CASE WHEN marketing_category IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'dosage_form' AS column_name, avg(CASE WHEN dosage_form IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'route' AS column_name, avg(CASE WHEN route IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'product_type' AS column_name, avg(CASE WHEN product_type IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'marketing_start_date' AS column_name, avg(CASE WHEN marketing_start_date IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'application_number' AS column_name, avg(CASE WHEN application_number IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'listing_expiration_date' AS column_name, avg(CASE WHEN listing_expiration_date IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'marketing_end_date' AS column_name, avg(CASE WHEN marketing_end_date IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'pharm_class' AS column_name, avg(CASE WHEN pharm_class IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'dea_schedule' AS column_name, avg(CASE WHEN dea_schedule IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
UNION ALL SELECT 'packaging' AS column_name, avg(CASE WHEN packaging IS NULL THEN 1 ELSE 0 END) AS null_fraction FROM ndc_products
