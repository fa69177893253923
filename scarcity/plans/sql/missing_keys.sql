SELECT 'missing_package_ndc' AS metric, CAST(count(*) FILTER (WHERE (package_ndc IS NULL OR replace(package_ndc, ' ', '') = '')) AS BIGINT) AS issue_count FROM e_plus
UNION ALL SELECT 'missing_company_name', CAST(count(*) FILTER (WHERE (company_name IS NULL OR replace(company_name, ' ', '') = '')) AS BIGINT) FROM e_plus
UNION ALL SELECT 'missing_status', CAST(count(*) FILTER (WHERE (status IS NULL OR replace(status, ' ', '') = '')) AS BIGINT) FROM e_plus
