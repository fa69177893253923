SELECT shortage_id, initial_posting_date, update_date, posted_on, updated_on,
       CAST(date_diff('day', posted_on, updated_on) AS INTEGER) AS duration_days
FROM e_plus
