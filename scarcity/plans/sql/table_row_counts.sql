SELECT 'raw_ndc' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc_packaging', CAST(count(*) AS BIGINT) FROM raw_ndc_packaging
UNION ALL SELECT 'raw_drug_shortages', CAST(count(*) AS BIGINT) FROM raw_drug_shortages
UNION ALL SELECT 'shortage_contacts', CAST(count(*) AS BIGINT) FROM shortage_notices WHERE contact_info <> ''
UNION ALL SELECT 'shortages_with_ndc', CAST(count(*) AS BIGINT) FROM shortages_with_ndc
