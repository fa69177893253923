, days AS (
    SELECT DISTINCT package_ndc, updated_on, lower(status) = 'resolved' AS resolved,
           CASE WHEN brand_name <> '' THEN 'Branded Drug' ELSE 'Generic/Unbranded' END AS drug_type
    FROM e_plus
    WHERE package_ndc IS NOT NULL AND updated_on IS NOT NULL AND lower(status) IN ('current', 'resolved')
),
-- The end of a current day's episode is the first resolved date from that day on.
ends AS (
    SELECT c.package_ndc, c.drug_type, c.updated_on, min(r.updated_on) AS ended_on
    FROM days c LEFT JOIN days r ON r.package_ndc = c.package_ndc AND r.resolved AND r.updated_on >= c.updated_on
    WHERE NOT c.resolved
    GROUP BY ALL
)
SELECT package_ndc, drug_type, min(updated_on) AS started_on, ended_on,
       CAST(date_diff('day', min(updated_on), ended_on) AS INTEGER) AS length_days
FROM ends
GROUP BY package_ndc, drug_type, ended_on
