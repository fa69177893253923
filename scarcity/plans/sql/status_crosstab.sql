SELECT c.company_name, s.status, CAST(coalesce(n.row_count, 0) AS BIGINT) AS row_count
FROM (SELECT company_key, min(company_name) AS company_name FROM e_plus WHERE company_key IS NOT NULL
      GROUP BY company_key ORDER BY count(*) DESC, company_key ASC LIMIT 10) c
CROSS JOIN (SELECT lower(status) AS status_key, min(status) AS status FROM e_plus WHERE status IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT company_key, lower(status) AS status_key, count(*) AS row_count FROM e_plus
           WHERE status IS NOT NULL GROUP BY 1, 2) n
       ON n.company_key = c.company_key AND n.status_key = s.status_key
