WITH {{_daily}}
SELECT funding_entity, max(affiliation_party) AS affiliation_party, max(affiliation_brexit) AS affiliation_brexit,
  count(DISTINCT ad_id) AS ads, min(delivery_day) AS first_day, max(delivery_day) AS last_day,
  sum(spend_gbp_lower) AS spend_gbp_lower, sum(spend_gbp_mid) AS spend_gbp_mid, sum(spend_gbp_upper) AS spend_gbp_upper
FROM daily GROUP BY funding_entity
