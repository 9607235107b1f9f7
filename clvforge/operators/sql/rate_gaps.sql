SELECT o.k AS currency_key, o.order_date, count(*) AS gap_orders, sum(o.total_amount) AS gap_amount
FROM (SELECT nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS k, order_date, total_amount FROM raw_orders
      WHERE total_amount > 0 AND NOT isnan(total_amount)) o
WHERE o.k IS NOT NULL AND o.k <> 'USD' AND NOT EXISTS (
  SELECT 1 FROM exchange_rates r WHERE nullif(upper(regexp_replace(r.currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') = o.k AND r.date = o.order_date
    AND r.rate_to_usd IS NOT NULL AND NOT isnan(r.rate_to_usd))
GROUP BY 1, 2
