SELECT 'ndc_products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 16 AS column_count,
       ['product_ndc', 'generic_name', 'labeler_name', 'brand_name', 'finished', 'marketing_category', 'dosage_form', 'route', 'product_type', 'marketing_start_date', 'application_number', 'listing_expiration_date', 'marketing_end_date', 'pharm_class', 'dea_schedule', 'packaging'] AS column_names
FROM ndc_products
UNION ALL SELECT 'shortage_notices', CAST(count(*) AS BIGINT), 17,
       ['package_ndc', 'generic_name', 'company_name', 'status', 'therapeutic_category', 'initial_posting_date', 'update_date', 'presentation', 'contact_info', 'availability', 'shortage_reason', 'update_type', 'discontinued_date', 'change_date', 'resolved_note', 'dosage_form', 'received_at']
FROM shortage_notices
UNION ALL SELECT 'feed_envelopes', CAST(count(*) AS BIGINT), 5,
       ['envelope_id', 'feed', 'file_name', 'landed_at', 'payload']
FROM feed_envelopes
