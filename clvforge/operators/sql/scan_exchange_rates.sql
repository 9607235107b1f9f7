SELECT currency, rate_to_usd, date FROM exchange_rates
