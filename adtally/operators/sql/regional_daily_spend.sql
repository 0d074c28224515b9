WITH {{_daily}},
cur AS (
  SELECT r.* FROM ad_regions r
  JOIN (SELECT ad_id, max(batch_id) AS b FROM ad_regions GROUP BY ad_id) m
    ON m.ad_id = r.ad_id AND r.batch_id IS NOT DISTINCT FROM m.b
)
SELECT d.delivery_day, s.region, d.affiliation_party,
  sum(d.spend_gbp_mid * s.percentage) AS spend_gbp_mid, sum(d.impressions_mid * s.percentage) AS impressions_mid
FROM daily d JOIN cur s ON s.ad_id = d.ad_id
GROUP BY d.delivery_day, s.region, d.affiliation_party
