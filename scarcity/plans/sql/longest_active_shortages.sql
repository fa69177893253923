SELECT company_name AS manufacturer, shortage_generic_name AS generic_name, brand_name,
       manufacturer AS ndc_labeler, shortage_dosage_form AS dosage_form, route AS administration_route,
       package_description, product_type, initial_posting_date AS posted_date,
       CAST(age AS BIGINT) AS days_active
FROM e_plus WHERE is_cur AND product_ndc IS NOT NULL
ORDER BY age DESC NULLS LAST, shortage_id ASC LIMIT 50
