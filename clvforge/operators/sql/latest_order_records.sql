SELECT order_id, customer_id, order_date, total_amount, currency, status, ingested_at, num_records FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS num_records,
    row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM raw_orders) t WHERE rn = 1
