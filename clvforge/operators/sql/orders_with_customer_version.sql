WITH versions AS (
  SELECT customer_id, load_seq, full_name, email, phone, ingested_at FROM raw_customers
  UNION SELECT customer_id, load_seq, full_name, email, phone, ingested_at FROM customer_feed
), records AS (
  SELECT DISTINCT order_id, ingested_at, customer_id FROM raw_orders
), linked AS (
  SELECT r.order_id, r.ingested_at, r.customer_id, count(v.load_seq) AS versions,
    max({'load_seq': v.load_seq, 'full_name': v.full_name, 'email': v.email, 'phone': v.phone}) FILTER (v.ingested_at <= r.ingested_at) AS held
  FROM records r LEFT JOIN versions v ON v.customer_id = r.customer_id
  GROUP BY ALL
)
SELECT order_id, ingested_at, customer_id,
  CASE WHEN held IS NOT NULL THEN 'in_force' WHEN versions > 0 THEN 'not_landed' ELSE 'unknown' END AS version_state,
  held.load_seq AS load_seq, held.full_name AS full_name, held.email AS email, held.phone AS phone
FROM linked
