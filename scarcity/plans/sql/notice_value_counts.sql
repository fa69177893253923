SELECT column_name, value, value_count FROM (
    SELECT column_name, value, CAST(count(*) AS BIGINT) AS value_count,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) AS rk
    FROM (SELECT 'status' AS column_name, status AS value FROM shortage_notices
          UNION ALL SELECT 'therapeutic_category', array_to_string(therapeutic_category, ';') FROM shortage_notices
          UNION ALL SELECT 'company_name', company_name FROM shortage_notices
          UNION ALL SELECT 'dosage_form', dosage_form FROM shortage_notices)
    WHERE value IS NOT NULL GROUP BY column_name, value)
WHERE column_name = 'status' OR rk <= 10
