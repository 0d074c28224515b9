WITH {{_daily}},
cur AS (
  SELECT g.* FROM ad_demographics g
  JOIN (SELECT ad_id, max(batch_id) AS b FROM ad_demographics GROUP BY ad_id) m
    ON m.ad_id = g.ad_id AND g.batch_id IS NOT DISTINCT FROM m.b
)
SELECT d.affiliation_party, s.age, s.gender,
  sum(d.spend_gbp_mid * s.percentage) AS spend_gbp_mid, sum(d.impressions_mid * s.percentage) AS impressions_mid
FROM daily d JOIN cur s ON s.ad_id = d.ad_id
GROUP BY d.affiliation_party, s.age, s.gender
