-- Staged tables and the enriched notice table E, over the raw tables
-- ndc_products and shortage_notices. Every query file continues this WITH list.
WITH
raw_ndc AS (
    SELECT nullif(product_ndc, '') AS product_ndc,
           nullif(generic_name, '') AS generic_name,
           nullif(labeler_name, '') AS labeler_name,
           nullif(brand_name, '') AS brand_name,
           finished,
           nullif(marketing_category, '') AS marketing_category,
           nullif(dosage_form, '') AS dosage_form,
           nullif(array_to_string(route, ';'), '') AS route,
           nullif(product_type, '') AS product_type,
           nullif(marketing_start_date, '') AS marketing_start_date,
           nullif(application_number, '') AS application_number
    FROM ndc_products
),
raw_ndc_packaging AS (
    SELECT nullif(p.package_ndc, '') AS package_ndc,
           nullif(product_ndc, '') AS product_ndc,
           nullif(p.description, '') AS description,
           nullif(p.marketing_start_date, '') AS marketing_start_date
    FROM (SELECT product_ndc, unnest(packaging) AS p FROM ndc_products)
),
notices_flat AS (
    SELECT nullif(package_ndc, '') AS package_ndc,
           nullif(generic_name, '') AS generic_name,
           nullif(company_name, '') AS company_name,
           nullif(status, '') AS status,
           nullif(array_to_string(therapeutic_category, ';'), '') AS therapeutic_category,
           nullif(initial_posting_date, '') AS initial_posting_date,
           nullif(update_date, '') AS update_date,
           nullif(presentation, '') AS dosage_form,
           CAST(NULL AS VARCHAR) AS reason
    FROM shortage_notices
),
raw_drug_shortages AS (
    SELECT CAST(row_number() OVER (
               ORDER BY package_ndc NULLS FIRST, generic_name NULLS FIRST,
                        company_name NULLS FIRST, status NULLS FIRST,
                        therapeutic_category NULLS FIRST, initial_posting_date NULLS FIRST,
                        update_date NULLS FIRST, dosage_form NULLS FIRST) AS BIGINT) AS shortage_id,
           *
    FROM notices_flat
),
pkg_unique AS (
    SELECT package_ndc, product_ndc, description, marketing_start_date
    FROM (SELECT *, row_number() OVER (
                     PARTITION BY package_ndc
                     ORDER BY product_ndc NULLS LAST, description NULLS LAST,
                              marketing_start_date NULLS LAST) AS rn
          FROM raw_ndc_packaging WHERE package_ndc IS NOT NULL)
    WHERE rn = 1
),
prod_unique AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (
                     PARTITION BY product_ndc
                     ORDER BY marketing_start_date NULLS LAST, generic_name NULLS FIRST,
                              labeler_name NULLS FIRST, brand_name NULLS FIRST, finished NULLS FIRST,
                              marketing_category NULLS FIRST, dosage_form NULLS FIRST,
                              route NULLS FIRST, product_type NULLS FIRST,
                              application_number NULLS FIRST) AS rn
          FROM raw_ndc WHERE product_ndc IS NOT NULL)
    WHERE rn = 1
),
catalogue AS (
    SELECT k.package_ndc, k.product_ndc,
           k.description AS package_description,
           k.marketing_start_date AS package_marketing_start_date,
           p.generic_name AS ndc_generic_name, p.labeler_name AS manufacturer, p.brand_name,
           p.finished, p.marketing_category, p.dosage_form AS ndc_dosage_form, p.route,
           p.product_type, p.application_number
    FROM pkg_unique k LEFT JOIN prod_unique p ON k.product_ndc = p.product_ndc
),
shortages_with_ndc AS (
    SELECT s.shortage_id, s.package_ndc, s.generic_name AS shortage_generic_name,
           s.company_name, s.status, s.therapeutic_category, s.initial_posting_date,
           s.update_date, s.dosage_form AS shortage_dosage_form, s.reason,
           c.product_ndc, c.package_description, c.package_marketing_start_date,
           c.ndc_generic_name, c.manufacturer, c.brand_name, c.finished,
           c.marketing_category, c.ndc_dosage_form, c.route, c.product_type,
           c.application_number
    FROM raw_drug_shortages s LEFT JOIN catalogue c ON s.package_ndc = c.package_ndc
),
-- E with derived columns: current flag, age in days to 2027-01-01 from a
-- compact (yyyyMMdd) posting date, and the ISO-then-compact posting date.
e_plus AS (
    SELECT *,
           lower(status) = 'current' AS is_cur,
           lower(company_name) AS company_key,
           date_diff('day',
               CASE WHEN regexp_full_match(initial_posting_date, '[0-9]{8}')
                    THEN CAST(try_strptime(initial_posting_date, '%Y%m%d') AS DATE) END,
               DATE '2027-01-01') AS age,
           date_diff('day',
               coalesce(
                   CASE WHEN regexp_full_match(initial_posting_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                        THEN CAST(try_strptime(initial_posting_date, '%Y-%m-%d') AS DATE) END,
                   CASE WHEN regexp_full_match(initial_posting_date, '[0-9]{8}')
                        THEN CAST(try_strptime(initial_posting_date, '%Y%m%d') AS DATE) END),
               DATE '2027-01-01') AS age_iso,
           coalesce(
               CASE WHEN regexp_full_match(initial_posting_date, '[0-9]{8}')
                    THEN CAST(try_strptime(initial_posting_date, '%Y%m%d') AS DATE) END,
               CASE WHEN regexp_full_match(initial_posting_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN CAST(try_strptime(initial_posting_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(initial_posting_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(initial_posting_date, '%m/%d/%Y') AS DATE) END) AS posted_on,
           coalesce(
               CASE WHEN regexp_full_match(update_date, '[0-9]{8}')
                    THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) END,
               CASE WHEN regexp_full_match(update_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN CAST(try_strptime(update_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END) AS updated_on
    FROM shortages_with_ndc
)
