SELECT w.package_ndc, w.generic_name, w.company_name, w.status, w.therapeutic_category,
       w.initial_posting_date, w.update_date, w.presentation, w.availability, w.shortage_reason,
       w.update_type, w.discontinued_date, w.change_date, w.resolved_note, w.dosage_form,
       p.product_ndc, p.description, p.marketing_start_date
FROM shortage_notices w LEFT JOIN raw_ndc_packaging p ON w.package_ndc = p.package_ndc
