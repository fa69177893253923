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
),
episodes AS (
    SELECT drug_type, min(updated_on) AS started_on, ended_on
    FROM ends GROUP BY package_ndc, drug_type, ended_on
),
lengths AS (
    SELECT drug_type, coalesce(ended_on <= DATE '2027-01-01', false) AS over,
           date_diff('day', started_on,
                     CASE WHEN ended_on <= DATE '2027-01-01' THEN ended_on ELSE DATE '2027-01-01' END) AS lasted
    FROM episodes WHERE started_on <= DATE '2027-01-01'
),
ended_after AS (
    SELECT DISTINCT drug_type, lasted AS day FROM lengths WHERE over
),
counts AS (
    SELECT d.drug_type, d.day,
           count(*) AS at_risk, count(*) FILTER (WHERE l.over AND l.lasted = d.day) AS ended
    FROM ended_after d JOIN lengths l ON l.drug_type = d.drug_type AND l.lasted >= d.day
    GROUP BY d.drug_type, d.day
)
SELECT drug_type, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(ended AS BIGINT) AS ended,
       product(1 - CAST(ended AS DOUBLE) / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY drug_type ORDER BY day)
           AS share_unresolved
FROM counts
