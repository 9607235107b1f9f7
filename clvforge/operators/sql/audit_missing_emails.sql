SELECT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM raw_customers WHERE (email IS NULL OR trim(email, ' ') = '')
