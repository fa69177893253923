, received AS (
    SELECT CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month,
           nullif(s.package_ndc, '') AS package_ndc, nullif(company_name, '') AS company_name, nullif(status, '') AS status,
           nullif(initial_posting_date, '') AS posted, nullif(update_date, '') AS updated, c.product_ndc
    FROM shortage_notices s LEFT JOIN catalogue c ON c.package_ndc = nullif(s.package_ndc, '')
),
faults AS (
    SELECT month, unnest([
        {'metric': 'missing_package_ndc', 'faulty': package_ndc IS NULL OR replace(package_ndc, ' ', '') = ''},
        {'metric': 'missing_company_name', 'faulty': company_name IS NULL OR replace(company_name, ' ', '') = ''},
        {'metric': 'missing_status', 'faulty': status IS NULL OR replace(status, ' ', '') = ''},
        {'metric': 'invalid_initial_posting_date', 'faulty': NOT coalesce(regexp_full_match(posted, '[0-9]{8}'), true)},
        {'metric': 'invalid_update_date', 'faulty': NOT coalesce(regexp_full_match(updated, '[0-9]{8}'), true)},
        {'metric': 'unmatched', 'faulty': product_ndc IS NULL}]) AS f
    FROM received
),
-- Shares in hundredths of a percent, so that all arithmetic is on whole numbers.
shares AS (
    SELECT month, f.metric AS metric, (count(*) FILTER (WHERE f.faulty) * 20000 + count(*)) // (2 * count(*)) AS share
    FROM faults GROUP BY ALL
),
past AS (
    SELECT *, coalesce(list(share) OVER (PARTITION BY metric ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), []) AS before
    FROM shares
),
based AS (
    SELECT *, CASE WHEN len(before) >= 6
                   THEN list_sort(before)[(len(before) + 1) // 2] + list_sort(before)[len(before) // 2 + 1] END AS twice
    FROM past
),
spread AS (
    SELECT *, list_sort(list_transform(before, lambda x: abs(2 * x - twice))) AS apart FROM based
),
judged AS (
    SELECT *, CASE WHEN twice IS NOT NULL THEN apart[(len(apart) + 1) // 2] + apart[len(apart) // 2 + 1] END AS four_times
    FROM spread
)
SELECT month, metric, CAST(share AS DOUBLE) / 100 AS value, CAST(twice AS DOUBLE) / 200 AS baseline,
       CAST(four_times AS DOUBLE) / 400 AS deviation,
       CASE WHEN twice IS NULL THEN 'NO HISTORY'
            WHEN 4 * share - 2 * twice > 5 * four_times AND 2 * share - twice > 200 THEN 'ALERT' ELSE 'OK' END AS result
FROM judged
