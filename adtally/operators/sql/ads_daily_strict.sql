WITH {{_calendar}}, {{_delivery}},
large AS (
  SELECT funding_entity FROM ads WHERE funding_entity IS NOT NULL
  GROUP BY funding_entity HAVING sum(spend_upper) > 10000
),
rates AS (SELECT currency, rate_date, max(gbp_value) AS gbp_value FROM exchange_rates GROUP BY ALL),
ad_days AS (
  SELECT a.*, d.days_running, c.day AS delivery_day
  FROM ads a JOIN delivery d ON d.ad_id = a.id
  JOIN cal c ON c.day >= d.delivery_start AND c.day <= d.delivery_end
  WHERE c.day > DATE '2019-08-24' AND a.capture_date_time > TIMESTAMP '2019-01-01 00:00:00'
),
rows AS (
  SELECT a.*, f.affiliation_party, f.affiliation_brexit, r.gbp_value
  FROM ad_days a JOIN large USING (funding_entity)
  LEFT JOIN funding_entity_affiliations f ON f.funding_entity = a.funding_entity
  JOIN rates r ON r.currency = a.currency AND r.rate_date = a.delivery_day
  WHERE a.currency <> 'GBP'
  UNION ALL
  SELECT a.*, f.affiliation_party, f.affiliation_brexit, 1.0
  FROM ad_days a JOIN large USING (funding_entity)
  LEFT JOIN funding_entity_affiliations f ON f.funding_entity = a.funding_entity
  WHERE a.currency = 'GBP'
  UNION ALL
  SELECT a.*, NULL, NULL, 1.0 FROM ad_days a WHERE a.funding_entity IS NULL AND a.currency = 'GBP'
)
SELECT id AS ad_id, delivery_day, funding_entity, affiliation_party, affiliation_brexit, page_id, page_name,
  spend_lower / gbp_value / days_running AS spend_gbp_lower,
  spend_upper / gbp_value / days_running AS spend_gbp_upper,
  ((spend_upper - spend_lower) / 2 + spend_lower) / gbp_value / days_running AS spend_gbp_mid,
  impressions_lower / days_running AS impressions_lower,
  impressions_upper / days_running AS impressions_upper,
  ((impressions_upper - impressions_lower) / 2 + impressions_lower) / days_running AS impressions_mid,
  batch_id
FROM rows
