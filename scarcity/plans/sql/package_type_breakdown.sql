SELECT CASE WHEN contains(lower(package_description), 'bottle') THEN 'Bottle'
            WHEN contains(lower(package_description), 'vial') THEN 'Vial'
            WHEN contains(lower(package_description), 'blister') THEN 'Blister Pack'
            WHEN contains(lower(package_description), 'carton') THEN 'Carton'
            WHEN contains(lower(package_description), 'kit') THEN 'Kit'
            ELSE 'Other/Unknown' END AS package_type,
       CAST(count(*) AS BIGINT) AS shortage_count,
       CAST(count(DISTINCT company_key) AS BIGINT) AS manufacturers
FROM e_plus WHERE is_cur AND package_description IS NOT NULL GROUP BY 1
