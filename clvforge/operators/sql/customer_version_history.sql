SELECT customer_id,
  row_number() OVER w::integer AS version_number, load_seq, full_name, email, phone, signup_date,
  ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to, lead(ingested_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM (SELECT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM raw_customers UNION ALL SELECT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM customer_feed) u
      WHERE customer_id IS NOT NULL) v
WINDOW w AS (PARTITION BY customer_id ORDER BY load_seq)
