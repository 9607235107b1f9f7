SELECT order_id, customer_id, order_date, total_amount, currency, status, ingested_at,
  CASE WHEN total_amount IS NULL THEN 'null_amount' WHEN isnan(total_amount) THEN 'nan_amount'
       WHEN total_amount = 0 THEN 'zero_amount' ELSE 'negative_amount' END AS reason
FROM raw_orders WHERE NOT coalesce(total_amount > 0 AND NOT isnan(total_amount), false)
