SELECT order_id, customer_id, order_date, total_amount, currency, status, ingested_at FROM raw_orders WHERE total_amount <= 0
