SELECT o.customer_id, count(*) AS order_rows, count(DISTINCT o.order_id) AS distinct_orders,
  bool_or(f.customer_id IS NOT NULL) AS in_feed
FROM raw_orders o LEFT JOIN (SELECT DISTINCT customer_id FROM customer_feed) f ON o.customer_id = f.customer_id
WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
GROUP BY o.customer_id
