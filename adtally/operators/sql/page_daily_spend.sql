WITH {{_daily}}
SELECT delivery_day, page_id, min(page_name) AS page_name, sum(spend_gbp_mid) AS spend_gbp_mid,
  sum(impressions_mid) AS impressions_mid, count(DISTINCT ad_id) AS ads
FROM daily GROUP BY delivery_day, page_id
