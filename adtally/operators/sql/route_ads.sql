WITH large AS (
  SELECT funding_entity FROM ads WHERE funding_entity IS NOT NULL
  GROUP BY funding_entity HAVING sum(spend_upper) > 10000
)
SELECT a.id AS ad_id,
  CASE WHEN l.funding_entity IS NOT NULL AND a.currency = 'GBP' THEN 'base'
       WHEN l.funding_entity IS NOT NULL AND a.currency IS NOT NULL THEN 'foreign'
       WHEN a.funding_entity IS NULL AND a.currency = 'GBP' THEN 'anonymous'
       ELSE 'dropped' END AS route
FROM ads a LEFT JOIN large l ON l.funding_entity = a.funding_entity
