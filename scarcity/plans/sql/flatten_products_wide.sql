SELECT nullif(product_ndc, '') AS product_ndc,
       nullif(generic_name, '') AS generic_name,
       nullif(labeler_name, '') AS labeler_name,
       nullif(brand_name, '') AS brand_name,
       finished,
       nullif(marketing_category, '') AS marketing_category,
       nullif(dosage_form, '') AS dosage_form,
       nullif(array_to_string(route, ';'), '') AS route,
       nullif(product_type, '') AS product_type,
       nullif(marketing_start_date, '') AS marketing_start_date,
       nullif(application_number, '') AS application_number,
       nullif(listing_expiration_date, '') AS listing_expiration_date,
       nullif(marketing_end_date, '') AS marketing_end_date,
       nullif(array_to_string(pharm_class, ';'), '') AS pharm_class,
       nullif(dea_schedule, '') AS dea_schedule
FROM ndc_products
