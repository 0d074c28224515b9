WITH {{_calendar}}, {{_delivery}}
SELECT d.ad_id, c.day FROM delivery d JOIN cal c ON c.day >= d.delivery_start AND c.day <= d.delivery_end
