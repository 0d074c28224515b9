SELECT a.id, a.currency, r.rate_date, r.gbp_value, a.spend_lower / r.gbp_value AS spend_lower_gbp
FROM ads a JOIN exchange_rates r ON r.currency = a.currency
