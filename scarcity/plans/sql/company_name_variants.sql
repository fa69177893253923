SELECT lower(company_name) AS company_key, list_sort(list(DISTINCT company_name)) AS spellings,
       CAST(count(*) AS BIGINT) AS row_count
FROM shortage_notices WHERE company_name IS NOT NULL
GROUP BY lower(company_name) HAVING count(DISTINCT company_name) >= 2
