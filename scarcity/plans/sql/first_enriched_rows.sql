SELECT shortage_id, package_ndc, shortage_generic_name, company_name, status, product_ndc, manufacturer, brand_name
FROM e_plus ORDER BY shortage_id LIMIT 5
