SELECT o.order_id,
  count(DISTINCT o.status) + max(CASE WHEN o.status IS NULL THEN 1 ELSE 0 END) AS num_statuses,
  count(*) AS num_records,
  any_value(f.status) AS first_status,
  any_value(l.status) AS latest_status,
  min(o.ingested_at) AS first_ingested_at,
  max(o.ingested_at) AS last_ingested_at
FROM raw_orders o
JOIN (SELECT order_id, min(ingested_at) AS t0, max(ingested_at) AS t1 FROM raw_orders GROUP BY order_id) b ON o.order_id = b.order_id
JOIN (SELECT DISTINCT order_id, ingested_at, status FROM raw_orders) f ON f.order_id = o.order_id AND f.ingested_at = b.t0
JOIN (SELECT DISTINCT order_id, ingested_at, status FROM raw_orders) l ON l.order_id = o.order_id AND l.ingested_at = b.t1
GROUP BY o.order_id
HAVING count(DISTINCT o.status) + max(CASE WHEN o.status IS NULL THEN 1 ELSE 0 END) > 1
