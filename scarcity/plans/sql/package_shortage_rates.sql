, packages AS (
    SELECT package_ndc,
       CASE WHEN contains(lower(package_description), 'bottle') THEN 'Bottle'
            WHEN contains(lower(package_description), 'vial') THEN 'Vial'
            WHEN contains(lower(package_description), 'blister') THEN 'Blister Pack'
            WHEN contains(lower(package_description), 'carton') THEN 'Carton'
            WHEN contains(lower(package_description), 'kit') THEN 'Kit'
            ELSE 'Other/Unknown' END AS package_type,
       CASE WHEN contains(upper(route), 'ORAL') THEN 'Oral'
            WHEN contains(upper(route), 'INTRAVENOUS') OR contains(upper(route), 'IV') THEN 'Intravenous'
            WHEN contains(upper(route), 'INJECTION') THEN 'Injection'
            WHEN contains(upper(route), 'TOPICAL') THEN 'Topical'
            WHEN contains(upper(route), 'INHALATION') THEN 'Inhalation'
            ELSE 'Other' END AS administration_route,
       CASE WHEN brand_name <> '' THEN 'Branded Drug' ELSE 'Generic/Unbranded' END AS drug_type,
       package_ndc IN (SELECT package_ndc FROM notices_flat WHERE lower(status) = 'current' AND package_ndc IS NOT NULL) AS short
    FROM catalogue
)
SELECT CASE WHEN grouping(package_type) = 1 THEN 'All' ELSE package_type END AS package_type,
       CASE WHEN grouping(administration_route) = 1 THEN 'All' ELSE administration_route END AS administration_route,
       CASE WHEN grouping(drug_type) = 1 THEN 'All' ELSE drug_type END AS drug_type,
       CAST(count(*) AS BIGINT) AS packages,
       CAST(count(*) FILTER (WHERE short) AS BIGINT) AS packages_short,
       CAST((count(*) FILTER (WHERE short) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0::DOUBLE AS short_pct
FROM packages
GROUP BY CUBE (package_type, administration_route, drug_type)
HAVING count(*) > 0
