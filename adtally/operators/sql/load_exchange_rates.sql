WITH {{_fetched_rates}},
fresh AS (
  SELECT currency, rate_date, arg_max(gbp_value, (end_at, fetched_at, fetch_id)) AS gbp_value
  FROM fetched GROUP BY currency, rate_date
),
stored AS (SELECT currency, rate_date, max(gbp_value) AS gbp_value FROM exchange_rates GROUP BY ALL)
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.currency = s.currency AND f.rate_date = s.rate_date)
UNION ALL SELECT * FROM fresh
