SELECT 'orders' AS source, currency, nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS currency_key, count(*) AS rows FROM raw_orders GROUP BY currency
UNION ALL
SELECT 'rates' AS source, currency, nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS currency_key, count(*) AS rows FROM exchange_rates GROUP BY currency
