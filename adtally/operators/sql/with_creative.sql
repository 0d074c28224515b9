WITH {{_daily}}
SELECT d.ad_id, d.delivery_day, d.spend_gbp_mid, a.creative_body, a.creative_link_caption,
  a.creative_link_description, a.creative_link_title, a.snapshot_url
FROM daily d JOIN ads a ON a.id = d.ad_id
