, codes AS (
    SELECT package_ndc, count(*) AS notices,
           CASE WHEN regexp_full_match(package_ndc, '[0-9]{11}') THEN package_ndc[1:9]
                WHEN regexp_full_match(package_ndc, '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}')
                THEN lpad(split_part(package_ndc, '-', 1), 5, '0') || lpad(split_part(package_ndc, '-', 2), 4, '0')
           END AS digits
    FROM e_plus WHERE product_ndc IS NULL AND package_ndc IS NOT NULL
    GROUP BY package_ndc
),
products AS (
    SELECT DISTINCT product_ndc,
           lpad(split_part(product_ndc, '-', 1), 5, '0') || lpad(split_part(product_ndc, '-', 2), 4, '0') AS listed
    FROM raw_ndc WHERE regexp_full_match(product_ndc, '[0-9]{1,5}-[0-9]{1,4}')
),
-- Every code against every product: the places where their digits differ.
compared AS (
    SELECT package_ndc, product_ndc, notices, digits, listed,
           list_filter(range(1, 10), lambda i: digits[i] <> listed[i]) AS apart
    FROM codes, products WHERE digits IS NOT NULL
),
near AS (
    SELECT package_ndc, product_ndc, notices, CASE WHEN len(apart) = 0 THEN 0 ELSE 1 END AS errors
    FROM compared
    WHERE len(apart) <= 1
       OR (len(apart) = 2 AND apart[2] = apart[1] + 1
           AND digits[apart[1]] = listed[apart[2]] AND digits[apart[2]] = listed[apart[1]])
),
judged AS (
    SELECT *, EXISTS (
               SELECT 1 FROM notices_flat n JOIN raw_ndc p ON starts_with(lower(trim(n.generic_name)), lower(trim(p.generic_name)))
               WHERE n.package_ndc = near.package_ndc AND p.product_ndc = near.product_ndc AND trim(p.generic_name) <> ''
           ) AS same_drug
    FROM near
)
SELECT package_ndc, product_ndc, CAST(errors AS INTEGER) AS errors, same_drug, CAST(notices AS BIGINT) AS notices
FROM judged WHERE errors = 0 OR same_drug
