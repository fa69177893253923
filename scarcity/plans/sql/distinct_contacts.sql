SELECT DISTINCT package_ndc, contact_info
FROM shortage_notices WHERE package_ndc IS NOT NULL AND contact_info <> ''
