WITH {{_daily}}
SELECT d.delivery_day, d.funding_entity, d.affiliation_party, d.affiliation_brexit,
  a.creative_body, a.creative_link_caption, a.creative_link_description, a.creative_link_title,
  sum(d.spend_gbp_lower) AS spend_gbp_lower, sum(d.spend_gbp_upper) AS spend_gbp_upper,
  sum(d.spend_gbp_mid) AS spend_gbp_mid, sum(d.impressions_lower) AS impressions_lower,
  sum(d.impressions_upper) AS impressions_upper, sum(d.impressions_mid) AS impressions_mid,
  min(a.snapshot_url) AS snapshot_url, min(a.page_id) AS page_id, min(a.page_name) AS page_name,
  count(DISTINCT d.ad_id) AS instances
FROM daily d JOIN ads a ON a.id = d.ad_id
GROUP BY d.delivery_day, d.funding_entity, d.affiliation_party, d.affiliation_brexit,
  a.creative_body, a.creative_link_caption, a.creative_link_description, a.creative_link_title
HAVING sum(d.spend_gbp_mid) > 100
