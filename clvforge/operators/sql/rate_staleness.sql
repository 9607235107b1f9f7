WITH days AS (
  SELECT DISTINCT nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS currency_key, try_strptime(date, '%Y-%m-%d')::date AS rate_day
  FROM exchange_rates
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND rate_to_usd IS NOT NULL AND NOT isnan(rate_to_usd)
), gaps AS (
  SELECT currency_key, rate_day, (rate_day - lag(rate_day) OVER (PARTITION BY currency_key ORDER BY rate_day)) - 1 AS gap
  FROM days WHERE currency_key IS NOT NULL AND rate_day IS NOT NULL
)
SELECT currency_key, min(rate_day) AS first_rate_date, max(rate_day) AS last_rate_date, count(*) AS rate_days,
  ((max(rate_day) - min(rate_day)) + 1 - count(*))::integer AS missing_days,
  coalesce(max(gap), 0)::integer AS longest_gap_days
FROM gaps GROUP BY currency_key
