WITH {{_daily}},
per_party AS (
  SELECT delivery_day, affiliation_party, coalesce(sum(spend_gbp_mid), 0.0) AS spend_gbp_mid,
    count(DISTINCT ad_id) AS ads
  FROM daily GROUP BY delivery_day, affiliation_party
)
SELECT delivery_day, affiliation_party, spend_gbp_mid,
  CASE WHEN sum(spend_gbp_mid) OVER (PARTITION BY delivery_day) > 0
       THEN spend_gbp_mid / sum(spend_gbp_mid) OVER (PARTITION BY delivery_day) END AS share_of_day,
  ads
FROM per_party
