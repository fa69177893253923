SELECT s.package_ndc, s.generic_name AS shortage_generic_name, s.company_name, s.status,
       s.therapeutic_category, s.initial_posting_date, s.update_date, s.dosage_form AS shortage_dosage_form,
       s.reason, c.product_ndc, c.package_description, c.package_marketing_start_date, c.ndc_generic_name,
       c.manufacturer, c.brand_name, c.finished, c.marketing_category, c.ndc_dosage_form, c.route,
       c.product_type, c.application_number, s.received_at
FROM (SELECT nullif(package_ndc, '') AS package_ndc, nullif(generic_name, '') AS generic_name,
             nullif(company_name, '') AS company_name, nullif(status, '') AS status,
             nullif(array_to_string(therapeutic_category, ';'), '') AS therapeutic_category,
             nullif(initial_posting_date, '') AS initial_posting_date, nullif(update_date, '') AS update_date,
             nullif(presentation, '') AS dosage_form, CAST(NULL AS VARCHAR) AS reason, received_at
      FROM shortage_notices) s
LEFT JOIN catalogue c ON s.package_ndc = c.package_ndc
