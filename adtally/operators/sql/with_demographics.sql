WITH {{_calendar}}, {{_delivery}}
SELECT d.ad_id, c.day, g.age, g.gender, g.percentage
FROM delivery d JOIN cal c ON c.day >= d.delivery_start AND c.day <= d.delivery_end
JOIN ad_demographics g ON g.ad_id = d.ad_id
