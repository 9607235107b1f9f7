SELECT customer_id, full_name, phone FROM raw_customers WHERE (phone IS NULL OR trim(phone, ' ') = '') OR regexp_matches(phone, '[A-Za-z]')
