SELECT CASE WHEN contains(upper(route), 'ORAL') THEN 'Oral'
            WHEN contains(upper(route), 'INTRAVENOUS') OR contains(upper(route), 'IV') THEN 'Intravenous'
            WHEN contains(upper(route), 'INJECTION') THEN 'Injection'
            WHEN contains(upper(route), 'TOPICAL') THEN 'Topical'
            WHEN contains(upper(route), 'INHALATION') THEN 'Inhalation'
            ELSE 'Other' END AS administration_route, CASE WHEN contains(lower(package_description), 'bottle') THEN 'Bottle'
            WHEN contains(lower(package_description), 'vial') THEN 'Vial'
            WHEN contains(lower(package_description), 'blister') THEN 'Blister Pack'
            WHEN contains(lower(package_description), 'carton') THEN 'Carton'
            WHEN contains(lower(package_description), 'kit') THEN 'Kit'
            ELSE 'Other/Unknown' END AS package_type,
       CAST(count(*) AS BIGINT) AS shortage_count,
       CAST(count(DISTINCT product_ndc) AS BIGINT) AS products_affected,
       CAST(count(DISTINCT company_key) AS BIGINT) AS manufacturers
FROM e_plus WHERE is_cur AND route IS NOT NULL AND package_description IS NOT NULL GROUP BY 1, 2
