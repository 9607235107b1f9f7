SELECT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM raw_customers
WHERE signup_date IS NOT NULL AND trim(signup_date, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN try_strptime(replace(trim(signup_date, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END) IS NULL
