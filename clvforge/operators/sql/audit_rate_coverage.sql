SELECT currency, min(date) AS earliest_rate_date, max(date) AS latest_rate_date, count(*) AS num_days
FROM exchange_rates GROUP BY currency
