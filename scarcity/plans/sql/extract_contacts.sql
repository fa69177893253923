SELECT CAST(row_number() OVER (ORDER BY package_ndc NULLS FIRST, contact_info NULLS FIRST) AS BIGINT) AS contact_id,
       package_ndc, contact_info
FROM shortage_notices WHERE contact_info <> ''
