WITH {{_calendar}}, {{_delivery}},
large AS (
  SELECT funding_entity FROM ads WHERE funding_entity IS NOT NULL
  GROUP BY funding_entity HAVING sum(spend_upper) > 10000
),
cand AS (
  SELECT a.id, a.currency, c.day, d.days_running,
    (coalesce(a.spend_upper, a.spend_lower) - coalesce(a.spend_lower, a.spend_upper)) / 2
      + coalesce(a.spend_lower, a.spend_upper) AS mid
  FROM ads a JOIN large USING (funding_entity) JOIN delivery d ON d.ad_id = a.id
  JOIN cal c ON c.day >= d.delivery_start AND c.day <= d.delivery_end
  WHERE a.currency IS NOT NULL AND a.currency <> 'GBP' AND c.day > DATE '2019-08-24'
)
SELECT currency, count(*) AS dropped_days, count(DISTINCT id) AS ads_affected,
  sum(mid / days_running) AS lost_spend_mid
FROM cand WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r WHERE r.currency = cand.currency AND r.rate_date = cand.day)
GROUP BY currency
