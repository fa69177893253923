, listed AS (
    SELECT lower(trim(generic_name)) AS ingredient,
           CASE WHEN upper(route) LIKE '%ORAL%' THEN 'Oral'
                WHEN upper(route) LIKE '%INTRAVENOUS%' OR upper(route) LIKE '%IV%' THEN 'Intravenous'
                WHEN upper(route) LIKE '%INJECTION%' THEN 'Injection'
                WHEN upper(route) LIKE '%TOPICAL%' THEN 'Topical'
                WHEN upper(route) LIKE '%INHALATION%' THEN 'Inhalation'
                ELSE 'Other' END AS administration_route,
           product_ndc, labeler_name,
           product_ndc IN (SELECT product_ndc FROM e_plus WHERE is_cur AND product_ndc IS NOT NULL) AS short
    FROM raw_ndc
    WHERE route IS NOT NULL AND trim(generic_name) <> '' AND product_ndc IS NOT NULL
),
labelers AS (
    SELECT ingredient, administration_route, min(labeler_name) AS name
    FROM listed WHERE NOT short AND labeler_name IS NOT NULL
    GROUP BY ingredient, administration_route, lower(labeler_name)
)
SELECT ingredient, administration_route,
       count(DISTINCT product_ndc) FILTER (WHERE short) AS products_short,
       count(DISTINCT product_ndc) FILTER (WHERE NOT short) AS products_available,
       coalesce((SELECT list(name ORDER BY name) FROM labelers l
                 WHERE l.ingredient = listed.ingredient
                   AND l.administration_route = listed.administration_route), []) AS available_labelers
FROM listed
GROUP BY ingredient, administration_route
HAVING bool_or(short)
