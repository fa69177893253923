SELECT product_ndc, min(shortage_generic_name) AS generic_name, min(company_name) AS manufacturer,
       CAST(count(DISTINCT package_ndc) AS BIGINT) AS affected_packages
FROM e_plus WHERE product_ndc IS NOT NULL
GROUP BY product_ndc, lower(shortage_generic_name), lower(company_name)
HAVING count(DISTINCT package_ndc) > 1
