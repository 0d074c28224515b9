WITH {{_daily}}
SELECT d.delivery_day, k.keyword, sum(d.spend_gbp_mid) AS spend_gbp_mid,
  sum(d.impressions_mid) AS impressions_mid, count(DISTINCT d.ad_id) AS ads
FROM daily d JOIN (SELECT DISTINCT ad_id, keyword FROM ad_keywords) k ON k.ad_id = d.ad_id
GROUP BY d.delivery_day, k.keyword
