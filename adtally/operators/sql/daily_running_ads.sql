WITH {{_calendar}}, {{_delivery}}
SELECT c.day, count(a.id) AS running_ads, count(a.id) FILTER (WHERE a.funding_entity IS NULL) AS anonymous_ads
FROM cal c
LEFT JOIN delivery d ON c.day >= d.delivery_start AND c.day <= d.delivery_end
LEFT JOIN ads a ON a.id = d.ad_id
WHERE c.day <= DATE '2019-12-06'
GROUP BY c.day
