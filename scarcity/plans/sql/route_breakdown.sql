SELECT CASE WHEN contains(upper(route), 'ORAL') THEN 'Oral'
            WHEN contains(upper(route), 'INTRAVENOUS') OR contains(upper(route), 'IV') THEN 'Intravenous'
            WHEN contains(upper(route), 'INJECTION') THEN 'Injection'
            WHEN contains(upper(route), 'TOPICAL') THEN 'Topical'
            WHEN contains(upper(route), 'INHALATION') THEN 'Inhalation'
            ELSE 'Other' END AS administration_route,
       CAST(count(*) AS BIGINT) AS shortage_count,
       CAST(count(DISTINCT product_ndc) AS BIGINT) AS products_affected
FROM e_plus WHERE is_cur AND route IS NOT NULL GROUP BY 1
