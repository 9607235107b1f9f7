SELECT strftime(landed, '%Y-%m') AS landing_month, count(*) AS late_rows,
  max(days_late)::integer AS max_days_late, count(DISTINCT order_id) AS late_orders
FROM (SELECT order_id, (DATE '1970-01-01' + (epoch_us(ingested_at) // 86400000000)::integer) AS landed,
        ((DATE '1970-01-01' + (epoch_us(ingested_at) // 86400000000)::integer) - CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::date END) AS days_late FROM raw_orders) t
WHERE days_late >= 7 GROUP BY 1
