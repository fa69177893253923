, check_metrics AS (
    SELECT count(*) AS total_rows,
           count(product_ndc) AS joined_rows,
           count(*) FILTER (WHERE package_ndc IS NULL OR replace(package_ndc, ' ', '') = '') AS missing_package_ndc,
           count(*) FILTER (WHERE company_name IS NULL OR replace(company_name, ' ', '') = '') AS missing_company_name,
           count(*) FILTER (WHERE status IS NULL OR replace(status, ' ', '') = '') AS missing_status,
           count(*) FILTER (WHERE initial_posting_date IS NOT NULL AND initial_posting_date <> ''
                            AND NOT regexp_full_match(initial_posting_date, '[0-9]{8}')) AS invalid_initial_posting_date,
           count(*) FILTER (WHERE update_date IS NOT NULL AND update_date <> ''
                            AND NOT regexp_full_match(update_date, '[0-9]{8}')) AS invalid_update_date,
           max(update_date) AS latest_update_date,
           (SELECT count(*) FROM (SELECT shortage_id FROM e_plus GROUP BY shortage_id HAVING count(*) > 1))
               AS duplicate_shortage_ids
    FROM e_plus
)
SELECT check_name, metric, value, result, CAST(NULL AS VARCHAR) AS error
FROM (
    SELECT 'ndc_join_coverage' AS check_name, 'total_rows' AS metric, CAST(total_rows AS VARCHAR) AS value, CAST(NULL AS VARCHAR) AS result FROM check_metrics
    UNION ALL SELECT 'ndc_join_coverage', 'joined_rows', CAST(joined_rows AS VARCHAR), NULL FROM check_metrics
    UNION ALL SELECT 'ndc_join_coverage', 'unjoined_rows', CAST(total_rows - joined_rows AS VARCHAR), NULL FROM check_metrics
    UNION ALL SELECT 'ndc_join_coverage', 'join_success_pct',
        CASE WHEN total_rows > 0 THEN printf('%.2f', CAST((joined_rows * 20000 + total_rows) // (2 * total_rows) AS DOUBLE) / 100.0::DOUBLE) END,
        NULL FROM check_metrics
    UNION ALL SELECT 'missing_keys', 'missing_package_ndc', CAST(missing_package_ndc AS VARCHAR), NULL FROM check_metrics
    UNION ALL SELECT 'missing_keys', 'missing_company_name', CAST(missing_company_name AS VARCHAR), NULL FROM check_metrics
    UNION ALL SELECT 'missing_keys', 'missing_status', CAST(missing_status AS VARCHAR), NULL FROM check_metrics
    UNION ALL SELECT 'duplicate_ids', 'duplicate_shortage_ids', CAST(duplicate_shortage_ids AS VARCHAR), NULL FROM check_metrics
    UNION ALL SELECT 'invalid_dates', 'invalid_initial_posting_date', CAST(invalid_initial_posting_date AS VARCHAR), NULL FROM check_metrics
    UNION ALL SELECT 'invalid_dates', 'invalid_update_date', CAST(invalid_update_date AS VARCHAR), NULL FROM check_metrics
    UNION ALL SELECT 'enriched_non_empty', 'shortages_with_ndc_status',
        CASE WHEN total_rows > 0 THEN 'PASS' ELSE 'FAIL' END, CASE WHEN total_rows > 0 THEN 'PASS' ELSE 'FAIL' END FROM check_metrics
    UNION ALL SELECT 'latest_update', 'latest_update_date', latest_update_date, NULL FROM check_metrics
)
