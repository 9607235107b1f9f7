WITH usable AS (
  SELECT nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS k, date, rate_to_usd AS rate
  FROM exchange_rates WHERE rate_to_usd IS NOT NULL AND NOT isnan(rate_to_usd)
), daily AS (
  SELECT k, try_cast(date AS date) AS day, avg(rate) AS rate FROM usable
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS date) IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT o.k, o.total_amount, CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(order_date, 10) AS date) END AS day
  FROM (SELECT *, nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS k FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)) o
  WHERE o.k <> 'USD' AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.k = o.k AND u.date = o.order_date)
), valued AS (
  SELECT g.*, d.rate, CASE WHEN d.rate IS NULL THEN g.total_amount ELSE printf('%.2f', g.total_amount * d.rate)::double END AS value
  FROM gaps g ASOF LEFT JOIN daily d ON g.k = d.k AND g.day >= d.day
)
SELECT k AS currency_key, strftime(day, '%Y-%m') AS order_month, count(*) AS gap_rows, count(rate) AS carried_rows,
  sum(total_amount) AS kept_usd, sum(value) AS carried_usd, sum(value - total_amount) AS usd_change
FROM valued GROUP BY 1, 2
