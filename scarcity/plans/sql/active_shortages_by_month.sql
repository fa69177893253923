, days AS (
    SELECT DISTINCT package_ndc, updated_on, lower(status) = 'resolved' AS resolved
    FROM e_plus
    WHERE package_ndc IS NOT NULL AND updated_on IS NOT NULL AND lower(status) IN ('current', 'resolved')
),
ends AS (
    SELECT c.package_ndc, c.updated_on, min(r.updated_on) AS ended_on
    FROM days c LEFT JOIN days r ON r.package_ndc = c.package_ndc AND r.resolved AND r.updated_on >= c.updated_on
    WHERE NOT c.resolved
    GROUP BY ALL
),
found AS (
    SELECT min(updated_on) AS started_on, ended_on FROM ends GROUP BY package_ndc, ended_on
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(started_on)),
                                       date_trunc('month', greatest(max(started_on), max(ended_on))),
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM found
)
SELECT month,
       (SELECT count(*) FROM found WHERE date_trunc('month', started_on) = month) AS began,
       (SELECT count(*) FROM found WHERE date_trunc('month', ended_on) = month) AS ended,
       (SELECT count(*) FROM found
        WHERE started_on <= last_day(month) AND (ended_on IS NULL OR ended_on > last_day(month))) AS active_at_end
FROM months
