WITH dim AS (SELECT customer_id, full_name, CASE WHEN regexp_replace(email, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IS NULL OR regexp_replace(email, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(email, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'nan' THEN 'unknown@domain.com' ELSE regexp_replace(email, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS email, nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS phone, signup_date, load_seq, ingested_at
FROM (SELECT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN try_strptime(replace(trim(signup_date, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END DESC NULLS FIRST, load_seq DESC) = 1) kept),
 daily AS (
  SELECT nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS k, try_cast(date AS date) AS day, avg(rate_to_usd) AS rate FROM exchange_rates
  WHERE NOT isnan(rate_to_usd) AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS date) IS NOT NULL GROUP BY ALL
 ), dated AS (
  SELECT customer_id, total_amount, coalesce(nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), ''), 'USD') AS k, CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(order_date, 10) AS date) END AS day FROM raw_orders
  WHERE total_amount > 0 AND NOT isnan(total_amount) AND customer_id IN (SELECT customer_id FROM dim)
 ), valued AS (
  SELECT customer_id, o.day, CASE WHEN o.k = 'USD' THEN total_amount ELSE printf('%.2f', total_amount * rate)::double END AS usd
  FROM dated o ASOF LEFT JOIN daily d ON o.k = d.k AND o.day >= d.day WHERE o.day IS NOT NULL AND (o.k = 'USD' OR rate IS NOT NULL)
 )
SELECT customer_id, strftime(day, '%Y-%m') AS order_month, count(*) AS order_rows, sum(usd) AS spend_usd FROM valued GROUP BY 1, 2
