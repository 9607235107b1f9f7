WITH placed AS (
  SELECT order_id, arg_max(CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END, ingested_at) AS order_amount FROM raw_orders GROUP BY 1
), listed AS (
  SELECT order_id, sum(CASE WHEN line_amount IS NULL OR isnan(line_amount) THEN 0 ELSE line_amount END) AS items_amount, count(*) AS items
  FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY 1
)
SELECT * FROM (
  SELECT order_id, CASE WHEN l.items IS NULL THEN 'no_items' WHEN p.order_amount IS NULL THEN 'no_order'
    WHEN abs(order_amount - items_amount) > 0.01 * items THEN 'amounts_differ' END AS problem,
    order_amount, items_amount, coalesce(items, 0) AS items
  FROM placed p FULL JOIN listed l USING (order_id)
) WHERE problem IS NOT NULL
