SELECT nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS currency_key, date, count(*) AS num_rows,
  count(DISTINCT rate_to_usd) AS distinct_rates,
  min(CASE WHEN NOT isnan(rate_to_usd) THEN rate_to_usd END) AS min_rate,
  max(CASE WHEN NOT isnan(rate_to_usd) THEN rate_to_usd END) AS max_rate
FROM exchange_rates WHERE nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
