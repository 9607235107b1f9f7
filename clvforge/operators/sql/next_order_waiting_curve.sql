WITH bought AS (
  SELECT DISTINCT customer_id, try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::date AS d
  FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount) AND customer_id IS NOT NULL AND regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')
), waits AS (
  SELECT coalesce(lead(d) OVER w, (SELECT max(d) FROM bought)) - d AS days, lead(d) OVER w IS NOT NULL AS ended
  FROM bought WHERE d IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY d)
), lengths AS (
  SELECT days, count(*) FILTER (ended) AS returned, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk FROM waits GROUP BY days
)
SELECT days::integer AS days, at_risk::bigint AS at_risk, returned,
  CASE WHEN min(at_risk - returned) OVER w = 0 THEN 0.0 ELSE exp(sum(ln(greatest(1 - returned / at_risk, 1e-300))) OVER w) END AS share_waiting
FROM lengths WHERE returned > 0 WINDOW w AS (ORDER BY days)
