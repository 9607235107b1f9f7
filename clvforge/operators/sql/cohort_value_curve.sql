WITH cohorts AS (
SELECT customer_id, signup_date, strftime(CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN try_strptime(replace(trim(signup_date, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END, '%Y-%m') AS customer_cohort FROM (SELECT customer_id, full_name, email, phone, signup_date, load_seq, ingested_at FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY CASE WHEN regexp_full_match(trim(signup_date, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN try_strptime(replace(trim(signup_date, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END DESC NULLS FIRST, load_seq DESC) = 1) kept
), fact AS (
SELECT order_id, customer_id, order_date, total_amount, currency, status, ingested_at, usd_amount FROM (SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.currency, o.status, o.ingested_at,
  CASE WHEN o.k IS NULL OR o.k = 'USD' THEN o.total_amount
       WHEN r.rate IS NULL OR isnan(r.rate) THEN o.total_amount
       ELSE printf('%.2f', o.total_amount * r.rate)::double END AS usd_amount,
  o.k AS currency_key, r.rate AS rate_to_usd
FROM (SELECT *, nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS k FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)) o
LEFT JOIN (SELECT nullif(upper(regexp_replace(currency, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '') AS rk, date AS rd, rate_to_usd AS rate FROM exchange_rates) r
  ON o.order_date = r.rd AND o.k = r.rk) f
), dated AS (
  SELECT customer_id, usd_amount, try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::date AS d
  FROM fact WHERE regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')
), curve AS (
  SELECT customer_cohort, (datediff('month', strptime(customer_cohort || '-01', '%Y-%m-%d')::date, d))::integer AS month_number,
    count(DISTINCT customer_id) AS buyers, sum(usd_amount) AS usd_total
  FROM dated JOIN cohorts USING (customer_id) WHERE d IS NOT NULL AND customer_cohort IS NOT NULL GROUP BY ALL
)
SELECT customer_cohort, month_number, cohort_customers, buyers, usd_total, cumulative_usd, cumulative_usd / cohort_customers AS value_per_customer
FROM (SELECT *, sum(usd_total) OVER (PARTITION BY customer_cohort ORDER BY month_number) AS cumulative_usd FROM curve) c
JOIN (SELECT customer_cohort, count(*) AS cohort_customers FROM cohorts GROUP BY customer_cohort) USING (customer_cohort)
