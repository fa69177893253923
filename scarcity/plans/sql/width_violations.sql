SELECT 'raw_ndc' AS table_name, 'product_ndc' AS column_name, CAST(count(*) FILTER (WHERE length(product_ndc) > 20) AS BIGINT) AS issue_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'labeler_name' AS column_name, CAST(count(*) FILTER (WHERE length(labeler_name) > 255) AS BIGINT) AS issue_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'brand_name' AS column_name, CAST(count(*) FILTER (WHERE length(brand_name) > 255) AS BIGINT) AS issue_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'marketing_category' AS column_name, CAST(count(*) FILTER (WHERE length(marketing_category) > 100) AS BIGINT) AS issue_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'dosage_form' AS column_name, CAST(count(*) FILTER (WHERE length(dosage_form) > 100) AS BIGINT) AS issue_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'product_type' AS column_name, CAST(count(*) FILTER (WHERE length(product_type) > 100) AS BIGINT) AS issue_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'marketing_start_date' AS column_name, CAST(count(*) FILTER (WHERE length(marketing_start_date) > 20) AS BIGINT) AS issue_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'application_number' AS column_name, CAST(count(*) FILTER (WHERE length(application_number) > 50) AS BIGINT) AS issue_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, 'package_ndc' AS column_name, CAST(count(*) FILTER (WHERE length(package_ndc) > 30) AS BIGINT) AS issue_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, 'product_ndc' AS column_name, CAST(count(*) FILTER (WHERE length(product_ndc) > 20) AS BIGINT) AS issue_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, 'marketing_start_date' AS column_name, CAST(count(*) FILTER (WHERE length(marketing_start_date) > 20) AS BIGINT) AS issue_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'package_ndc' AS column_name, CAST(count(*) FILTER (WHERE length(package_ndc) > 30) AS BIGINT) AS issue_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'company_name' AS column_name, CAST(count(*) FILTER (WHERE length(company_name) > 255) AS BIGINT) AS issue_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE length(status) > 50) AS BIGINT) AS issue_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'therapeutic_category' AS column_name, CAST(count(*) FILTER (WHERE length(therapeutic_category) > 100) AS BIGINT) AS issue_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'initial_posting_date' AS column_name, CAST(count(*) FILTER (WHERE length(initial_posting_date) > 20) AS BIGINT) AS issue_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'update_date' AS column_name, CAST(count(*) FILTER (WHERE length(update_date) > 20) AS BIGINT) AS issue_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'dosage_form' AS column_name, CAST(count(*) FILTER (WHERE length(dosage_form) > 100) AS BIGINT) AS issue_count FROM raw_drug_shortages
