SELECT package_ndc, generic_name, company_name, status, therapeutic_category,
       initial_posting_date, update_date, presentation, availability, shortage_reason,
       update_type, discontinued_date, change_date, resolved_note, dosage_form
FROM shortage_notices
