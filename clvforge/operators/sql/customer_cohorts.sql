SELECT customer_id, signup_date, strftime(CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN try_strptime(replace(trim(signup_date, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END, '%Y-%m') AS customer_cohort FROM (SELECT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN try_strptime(replace(trim(signup_date, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END DESC NULLS FIRST, load_seq DESC) = 1) kept
