, cand_ndc AS (
    SELECT * FROM prod_unique
    UNION ALL SELECT * FROM raw_ndc WHERE product_ndc IS NULL
),
cand_pkg AS (
    SELECT package_ndc, product_ndc, description, marketing_start_date
    FROM (SELECT *, row_number() OVER (
                     PARTITION BY package_ndc
                     ORDER BY marketing_start_date NULLS LAST, product_ndc NULLS FIRST, description NULLS FIRST) AS rn
          FROM raw_ndc_packaging WHERE package_ndc IS NOT NULL)
    WHERE rn = 1
    UNION ALL SELECT * FROM raw_ndc_packaging WHERE package_ndc IS NULL
),
cand_contacts AS (
    SELECT package_ndc, contact_info FROM shortage_notices WHERE contact_info <> ''
),
table_checks AS (
    SELECT 'raw_ndc' AS table_name, count(*) AS candidate_rows,
           count(*) FILTER (WHERE product_ndc IS NULL)
         + count(*) FILTER (WHERE length(product_ndc) > 20 OR length(labeler_name) > 255 OR length(brand_name) > 255
                               OR length(marketing_category) > 100 OR length(dosage_form) > 100
                               OR length(product_type) > 100 OR length(marketing_start_date) > 20
                               OR length(application_number) > 50) AS violations
    FROM cand_ndc
    UNION ALL
    SELECT 'raw_ndc_packaging', count(*),
           count(*) FILTER (WHERE package_ndc IS NULL)
         + count(*) FILTER (WHERE length(package_ndc) > 30 OR length(product_ndc) > 20 OR length(marketing_start_date) > 20)
         + count(*) FILTER (WHERE product_ndc IS NOT NULL
                              AND product_ndc NOT IN (SELECT product_ndc FROM cand_ndc WHERE product_ndc IS NOT NULL))
    FROM cand_pkg
    UNION ALL
    SELECT 'raw_drug_shortages', count(*),
           count(*) FILTER (WHERE length(package_ndc) > 30 OR length(company_name) > 255 OR length(status) > 50
                               OR length(therapeutic_category) > 100 OR length(initial_posting_date) > 20
                               OR length(update_date) > 20)
    FROM raw_drug_shortages
    UNION ALL
    SELECT 'shortage_contacts', count(*), count(*) FILTER (WHERE length(package_ndc) > 30)
    FROM cand_contacts
),
refresh_totals AS (
    SELECT sum(violations) AS total, sum(violations) = 0 AS ok FROM table_checks
)
SELECT step, outcome, CAST(row_count AS BIGINT) AS row_count
FROM (
    SELECT 1 AS pos, 'stage_products' AS step, 'done' AS outcome, (SELECT count(*) FROM raw_ndc) AS row_count
    UNION ALL SELECT 2, 'stage_packages', 'done', (SELECT count(*) FROM raw_ndc_packaging)
    UNION ALL SELECT 3, 'stage_notices', 'done', (SELECT candidate_rows FROM table_checks WHERE table_name = 'raw_drug_shortages')
    UNION ALL SELECT 4, 'stage_contacts', 'done', (SELECT candidate_rows FROM table_checks WHERE table_name = 'shortage_contacts')
    UNION ALL SELECT 5, 'validate', CASE WHEN ok THEN 'done' ELSE 'failed' END, total FROM refresh_totals
    UNION ALL SELECT 6, 'publish', CASE WHEN ok THEN 'done' ELSE 'skipped' END, NULL FROM refresh_totals
    UNION ALL SELECT 7, 'enrich', CASE WHEN ok THEN 'done' ELSE 'skipped' END,
                     CASE WHEN ok THEN (SELECT count(*) FROM raw_drug_shortages) END FROM refresh_totals
    UNION ALL SELECT 8, 'publish_views', CASE WHEN ok THEN 'done' ELSE 'skipped' END, NULL FROM refresh_totals
)
