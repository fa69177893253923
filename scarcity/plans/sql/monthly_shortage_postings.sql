SELECT strftime(posted_on, '%Y-%m') AS posting_month,
       CAST(count(*) AS BIGINT) AS notices,
       CAST(count(*) FILTER (WHERE is_cur) AS BIGINT) AS current_notices,
       CAST(count(DISTINCT company_key) AS BIGINT) AS companies
FROM e_plus
GROUP BY 1
