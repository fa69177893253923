SELECT shortage_id, package_ndc, shortage_generic_name, company_name, status, product_ndc, manufacturer
FROM e_plus WHERE company_key IN (
    SELECT company_key FROM e_plus WHERE company_key IS NOT NULL
    GROUP BY company_key ORDER BY count(*) DESC, company_key ASC LIMIT 10)
