SELECT customer_id, load_seq, phone, nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS phone_std FROM raw_customers
