WITH {{_calendar}}, {{_delivery}},
rates AS (SELECT currency, rate_date, max(gbp_value) AS gbp_value FROM exchange_rates GROUP BY ALL)
SELECT d.ad_id, c.day, d.days_running, d.delivery_start, d.delivery_end, a.currency, r.gbp_value,
  a.spend_lower, a.impressions_lower,
  a.spend_lower / r.gbp_value / d.days_running AS spend_per_day,
  a.impressions_lower / d.days_running AS impressions_per_day,
  a.funding_entity, f.affiliation_party, f.affiliation_brexit
FROM ads a JOIN delivery d ON d.ad_id = a.id
JOIN cal c ON c.day >= d.delivery_start AND c.day <= d.delivery_end
JOIN rates r ON r.currency = a.currency AND r.rate_date = c.day
LEFT JOIN funding_entity_affiliations f ON f.funding_entity = a.funding_entity
WHERE d.delivery_start > DATE '2019-06-01' AND a.spend_lower > 0 AND a.funding_entity IS NOT NULL
ORDER BY d.ad_id NULLS FIRST, c.day NULLS FIRST, f.affiliation_party NULLS FIRST, f.affiliation_brexit NULLS FIRST
LIMIT 10
