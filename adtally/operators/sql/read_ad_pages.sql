WITH {{_sightings}}
SELECT landing_id, batch_id, term, term_no, page_no, position, fetched_at, ad_snapshot_url FROM sightings
