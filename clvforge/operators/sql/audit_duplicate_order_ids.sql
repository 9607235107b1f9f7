SELECT order_id, count(*) AS num_records,
  count(DISTINCT (order_id, customer_id, order_date, total_amount, currency, status, ingested_at)) AS num_distinct_records,
  count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS num_statuses
FROM raw_orders GROUP BY order_id HAVING count(*) > 1
