WITH {{_demographic_days}},
rated AS (
  SELECT a.*, r.gbp_value FROM ad_days a
  JOIN rates r ON r.currency = a.currency AND r.rate_date = a.delivery_day WHERE a.currency <> 'GBP'
  UNION ALL SELECT a.*, 1.0 FROM ad_days a WHERE a.currency = 'GBP'
)
SELECT a.id AS ad_id, a.delivery_day, a.funding_entity, f.affiliation_party, f.affiliation_brexit,
  a.page_id, a.page_name,
  a.spend_lower / a.gbp_value * g.percentage / a.days_running AS spend_gbp_lower,
  a.spend_upper / a.gbp_value * g.percentage / a.days_running AS spend_gbp_upper,
  ((a.spend_upper - a.spend_lower) / 2 + a.spend_lower) / a.gbp_value * g.percentage / a.days_running AS spend_gbp_mid,
  a.impressions_lower * g.percentage / a.days_running AS impressions_lower,
  a.impressions_upper * g.percentage / a.days_running AS impressions_upper,
  ((a.impressions_upper - a.impressions_lower) / 2 + a.impressions_lower) * g.percentage / a.days_running AS impressions_mid,
  g.age, g.gender
FROM rated a JOIN ad_demographics g ON g.ad_id = a.id
LEFT JOIN funding_entity_affiliations f ON f.funding_entity = a.funding_entity
WHERE a.capture_date_time > TIMESTAMP '2019-01-01 00:00:00'
  AND a.delivery_end > DATE '2019-08-24' AND a.delivery_day > DATE '2019-08-24'
