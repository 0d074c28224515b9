{{_calendar}}, {{_delivery}},
rates AS (SELECT currency, rate_date, max(gbp_value) AS gbp_value FROM exchange_rates GROUP BY ALL),
ad_days AS (
  SELECT a.*, d.days_running, d.delivery_end, c.day AS delivery_day
  FROM ads a JOIN delivery d ON d.ad_id = a.id
  JOIN cal c ON c.day >= d.delivery_start AND c.day <= d.delivery_end
  WHERE a.currency IS NOT NULL
)
