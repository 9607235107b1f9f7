SELECT customer_id, count(*) AS num_records FROM raw_customers GROUP BY customer_id HAVING count(*) > 1
