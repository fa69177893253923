SELECT product_ndc, min(shortage_generic_name) AS generic_name,
       CAST(count(DISTINCT package_ndc) AS BIGINT) AS affected_packages,
       arg_min(company_name, shortage_id) FILTER (WHERE company_name IS NOT NULL) AS manufacturer
FROM e_plus WHERE product_ndc IS NOT NULL AND shortage_generic_name IS NOT NULL
GROUP BY product_ndc, lower(shortage_generic_name)
HAVING count(DISTINCT package_ndc) > 1
