WITH {{_daily}},
lifetime AS (
  SELECT a.id, a.currency, d.days_running, d.delivery_start, d.delivery_end, (a.su - a.sl) / 2 + a.sl AS mid,
    CASE WHEN a.currency IS NULL THEN 'no_currency'
         WHEN a.funding_entity IS NULL AND a.currency <> 'GBP' THEN 'anonymous_foreign'
         WHEN a.funding_entity IS NOT NULL AND l.funding_entity IS NULL THEN 'small_funder'
         WHEN d.days_running IS NULL OR d.days_running < 1 THEN 'no_interval' END AS whole
  FROM filled a JOIN delivery d ON d.ad_id = a.id LEFT JOIN large l ON l.funding_entity = a.funding_entity
),
days AS (
  SELECT id, currency, mid, days_running,
    CAST(unnest(generate_series(delivery_start, delivery_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM lifetime WHERE whole IS NULL
),
reasons AS (
  SELECT id, currency, whole AS reason, 0 AS n, mid AS spend FROM lifetime WHERE whole IS NOT NULL
  UNION ALL
  SELECT id, days.currency,
    CASE WHEN day <= DATE '2019-08-24' THEN 'before_cutoff'
         WHEN day NOT IN (SELECT day FROM cal) THEN 'outside_calendar'
         WHEN days.currency <> 'GBP' AND r.rate_date IS NULL THEN 'no_rate'
         ELSE 'reported' END, 1, mid / days_running
  FROM days LEFT JOIN rates r ON r.currency = days.currency AND r.rate_date = days.day
)
SELECT currency, reason, count(DISTINCT id) AS ads, CAST(sum(n) AS BIGINT) AS ad_days, sum(spend) AS spend_mid
FROM reasons GROUP BY currency, reason
