WITH dimension AS (
SELECT customer_id, signup_date, strftime(CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN try_strptime(replace(trim(signup_date, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END, '%Y-%m') AS customer_cohort FROM (SELECT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN try_strptime(replace(trim(signup_date, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END DESC NULLS FIRST, load_seq DESC) = 1) kept
), fact AS (
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.currency, o.status, o.ingested_at,
  CASE WHEN o.k IS NULL OR o.k = 'USD' THEN o.total_amount
       WHEN r.rate IS NULL OR isnan(r.rate) THEN o.total_amount
       ELSE printf('%.2f', o.total_amount * r.rate)::double END AS usd_amount,
  o.k AS currency_key, r.rate AS rate_to_usd
FROM (SELECT *, nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS k FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)) o
LEFT JOIN (SELECT nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS rk, date AS rd, rate_to_usd AS rate FROM exchange_rates) r
  ON o.order_date = r.rd AND o.k = r.rk
), usable AS (
  SELECT DISTINCT nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS currency_key, date AS order_date, true AS usable FROM exchange_rates WHERE rate_to_usd IS NOT NULL AND NOT isnan(rate_to_usd)
), parted AS (
  SELECT customer_id, usd_amount, CASE
      WHEN row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, usd_amount) > 1 THEN 'repeated'
      WHEN lower(regexp_replace(status, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('cancelled', 'refunded', 'returned') THEN 'reversed'
      WHEN currency_key <> 'USD' AND usable IS NULL THEN 'unconverted' ELSE 'sales' END AS part
  FROM fact LEFT JOIN usable USING (currency_key, order_date)
)
SELECT d.customer_id, coalesce(sum(usd_amount), 0) AS reported_usd, coalesce(sum(usd_amount) FILTER (part = 'repeated'), 0) AS repeated_usd,
  coalesce(sum(usd_amount) FILTER (part = 'reversed'), 0) AS reversed_usd, coalesce(sum(usd_amount) FILTER (part = 'unconverted'), 0) AS unconverted_usd,
  coalesce(sum(usd_amount) FILTER (part = 'sales'), 0) AS sales_usd
FROM dimension d LEFT JOIN parted p ON p.customer_id = d.customer_id GROUP BY d.customer_id
