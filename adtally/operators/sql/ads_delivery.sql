WITH {{_delivery}}
SELECT ad_id, delivery_start, delivery_end, currently_running, days_running, batch_id FROM delivery
