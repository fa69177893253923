SELECT min(shortage_generic_name) AS generic_name, min(company_name) AS company_name,
       min(status) AS status, product_ndc, package_ndc, package_description,
       therapeutic_category, initial_posting_date, update_date
FROM e_plus WHERE is_cur
GROUP BY lower(shortage_generic_name), lower(company_name), lower(status), product_ndc,
         package_ndc, package_description, therapeutic_category, initial_posting_date, update_date
