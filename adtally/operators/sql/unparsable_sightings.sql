WITH {{_sightings}}
SELECT landing_id, batch_id, term, page_no, position, ad_snapshot_url FROM sightings WHERE id IS NULL
