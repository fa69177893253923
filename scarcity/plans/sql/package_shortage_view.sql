SELECT DISTINCT w.generic_name, w.company_name, w.status, p.description, p.product_ndc, w.package_ndc
FROM shortage_notices w LEFT JOIN raw_ndc_packaging p ON w.package_ndc = p.package_ndc
