, shortage_deliveries AS (
    SELECT envelope_id, json_extract(payload, '$.results') AS results,
           row_number() OVER (PARTITION BY file_name, payload ORDER BY landed_at, envelope_id) AS landing
    FROM feed_envelopes
    WHERE feed = 'shortages' AND json_valid(payload)
      AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY'
),
shortage_records AS (
    SELECT envelope_id, CAST(i AS INTEGER) AS record_no, json_extract(results, '$[' || i || ']') AS r
    FROM (SELECT envelope_id, results, unnest(range(CAST(json_array_length(results) AS BIGINT))) AS i
          FROM shortage_deliveries WHERE landing = 1)
)
SELECT envelope_id, record_no,
       nullif(json_extract_string(r, '$.package_ndc'), '') AS package_ndc,
       nullif(json_extract_string(r, '$.generic_name'), '') AS generic_name,
       nullif(json_extract_string(r, '$.company_name'), '') AS company_name,
       nullif(json_extract_string(r, '$.status'), '') AS status,
       nullif(CASE WHEN json_type(r, '$.therapeutic_category') = 'ARRAY'
                   THEN array_to_string(CAST(json_extract_string(r, '$.therapeutic_category[*]') AS VARCHAR[]), ';')
                   ELSE json_extract_string(r, '$.therapeutic_category') END, '') AS therapeutic_category,
       nullif(json_extract_string(r, '$.initial_posting_date'), '') AS initial_posting_date,
       nullif(json_extract_string(r, '$.update_date'), '') AS update_date,
       nullif(json_extract_string(r, '$.presentation'), '') AS dosage_form,
       nullif(CASE WHEN json_type(r, '$.contact_info') IN ('OBJECT', 'ARRAY')
                   THEN CAST(json_extract(r, '$.contact_info') AS VARCHAR)
                   ELSE json_extract_string(r, '$.contact_info') END, '') AS contact_info
FROM shortage_records
