SELECT status, count(*) AS num_orders FROM raw_orders GROUP BY status ORDER BY num_orders DESC
