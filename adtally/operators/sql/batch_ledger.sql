WITH {{_sightings}}
SELECT batch_id, id AS ad_id FROM sightings WHERE id IS NOT NULL
