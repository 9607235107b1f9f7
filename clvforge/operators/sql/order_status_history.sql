WITH records AS (SELECT DISTINCT order_id, ingested_at, status FROM raw_orders),
periods AS (
  SELECT * FROM records
  WINDOW landed AS (PARTITION BY order_id ORDER BY ingested_at)
  QUALIFY row_number() OVER landed = 1 OR status IS DISTINCT FROM lag(status) OVER landed
)
SELECT order_id, (row_number() OVER landed)::int AS period_number, status, ingested_at AS valid_from, lead(ingested_at) OVER landed AS valid_to,
  (epoch_us(lead(ingested_at) OVER landed) - epoch_us(ingested_at)) / 1e6 AS held_seconds
FROM periods WINDOW landed AS (PARTITION BY order_id ORDER BY ingested_at)
