WITH {{_daily}},
per_day AS (
  SELECT affiliation_party, delivery_day, coalesce(sum(spend_gbp_mid), 0.0) AS daily_mid,
    count(DISTINCT ad_id) AS ads
  FROM daily GROUP BY affiliation_party, delivery_day
)
SELECT affiliation_party, delivery_day, daily_mid,
  sum(daily_mid) OVER (PARTITION BY affiliation_party ORDER BY delivery_day
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_mid,
  ads
FROM per_day
