SELECT order_id, customer_id, order_date, total_amount, currency, status, ingested_at FROM raw_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
