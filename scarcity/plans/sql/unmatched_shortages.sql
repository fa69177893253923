SELECT package_ndc, generic_name, company_name
FROM shortage_notices s
WHERE NOT EXISTS (SELECT 1 FROM raw_ndc_packaging p
                  WHERE p.package_ndc = s.package_ndc AND p.product_ndc IS NOT NULL)
