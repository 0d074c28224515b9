WITH {{_daily}}
SELECT delivery_day, funding_entity, affiliation_party, affiliation_brexit,
  sum(spend_gbp_lower) AS spend_gbp_lower, sum(spend_gbp_upper) AS spend_gbp_upper,
  sum(spend_gbp_mid) AS spend_gbp_mid, sum(impressions_lower) AS impressions_lower,
  sum(impressions_upper) AS impressions_upper, sum(impressions_mid) AS impressions_mid
FROM daily GROUP BY ALL
