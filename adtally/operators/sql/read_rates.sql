WITH {{_fetched_rates}}
SELECT fetch_id, fetched_at, rate_date, currency, gbp_value FROM fetched
