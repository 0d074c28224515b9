WITH {{_fetched_rates}},
stored AS (SELECT currency, rate_date, max(gbp_value) AS gbp_value FROM exchange_rates GROUP BY ALL)
SELECT f.currency, f.rate_date, f.fetch_id, s.gbp_value AS stored_value, f.gbp_value AS fetched_value
FROM fetched f JOIN stored s ON s.currency = f.currency AND s.rate_date = f.rate_date
WHERE f.gbp_value IS DISTINCT FROM s.gbp_value
