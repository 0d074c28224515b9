{{_calendar}},
{{_delivery}},
large AS (
  SELECT funding_entity FROM ads WHERE funding_entity IS NOT NULL
  GROUP BY funding_entity HAVING sum(spend_upper) > 10000
),
labels AS (
  SELECT funding_entity, max(affiliation_party) AS affiliation_party,
         max(affiliation_brexit) AS affiliation_brexit
  FROM funding_entity_affiliations GROUP BY funding_entity
),
rates AS (
  SELECT currency, rate_date, max(gbp_value) AS gbp_value FROM exchange_rates GROUP BY currency, rate_date
),
filled AS (
  SELECT a.*, coalesce(spend_lower, spend_upper) AS sl, coalesce(spend_upper, spend_lower) AS su,
         coalesce(impressions_lower, impressions_upper) AS il, coalesce(impressions_upper, impressions_lower) AS iu
  FROM ads a
),
ad_days AS (
  SELECT a.*, d.days_running, c.day AS delivery_day
  FROM filled a JOIN delivery d ON d.ad_id = a.id
  JOIN cal c ON c.day >= d.delivery_start AND c.day <= d.delivery_end
  WHERE c.day > DATE '2019-08-24' AND d.delivery_end > DATE '2019-08-24'
),
foreign_rows AS (
  SELECT a.id AS ad_id, a.delivery_day, a.funding_entity, f.affiliation_party, f.affiliation_brexit,
    a.page_id, a.page_name, r.gbp_value, a.sl, a.su, a.il, a.iu, a.days_running, a.batch_id, 'foreign' AS route
  FROM ad_days a JOIN large USING (funding_entity)
  LEFT JOIN labels f ON f.funding_entity = a.funding_entity
  JOIN rates r ON r.currency = a.currency AND r.rate_date = a.delivery_day
  WHERE a.currency <> 'GBP'
),
base_rows AS (
  SELECT a.id AS ad_id, a.delivery_day, a.funding_entity, f.affiliation_party, f.affiliation_brexit,
    a.page_id, a.page_name, 1.0 AS gbp_value, a.sl, a.su, a.il, a.iu, a.days_running, a.batch_id, 'base' AS route
  FROM ad_days a JOIN large USING (funding_entity)
  LEFT JOIN labels f ON f.funding_entity = a.funding_entity
  WHERE a.currency = 'GBP'
),
anonymous_rows AS (
  SELECT a.id AS ad_id, a.delivery_day, a.funding_entity, CAST(NULL AS VARCHAR) AS affiliation_party,
    CAST(NULL AS VARCHAR) AS affiliation_brexit, a.page_id, a.page_name, 1.0 AS gbp_value,
    a.sl, a.su, a.il, a.iu, a.days_running, a.batch_id, 'anonymous' AS route
  FROM ad_days a WHERE a.funding_entity IS NULL AND a.currency = 'GBP'
),
daily_routed AS (
  SELECT ad_id, delivery_day, funding_entity, affiliation_party, affiliation_brexit, page_id, page_name,
    sl / gbp_value / days_running AS spend_gbp_lower,
    su / gbp_value / days_running AS spend_gbp_upper,
    ((su - sl) / 2 + sl) / gbp_value / days_running AS spend_gbp_mid,
    il / days_running AS impressions_lower,
    iu / days_running AS impressions_upper,
    ((iu - il) / 2 + il) / days_running AS impressions_mid,
    batch_id, route
  FROM (SELECT * FROM foreign_rows UNION ALL SELECT * FROM base_rows UNION ALL SELECT * FROM anonymous_rows) u
),
daily AS (
  SELECT * EXCLUDE (route) FROM daily_routed
)
