WITH {{_sightings}}
SELECT landing_id, batch_id, term, term_no, page_no, position, fetched_at, id,
  TRY_CAST(left(ad->>'$.ad_creation_time', 19) AS TIMESTAMP) AS creation_time,
  ad->>'$.ad_creative_body' AS creative_body,
  ad->>'$.ad_creative_link_caption' AS creative_link_caption,
  ad->>'$.ad_creative_link_description' AS creative_link_description,
  ad->>'$.ad_creative_link_title' AS creative_link_title,
  TRY_CAST(left(ad->>'$.ad_delivery_start_time', 19) AS TIMESTAMP) AS delivery_start_time,
  TRY_CAST(left(ad->>'$.ad_delivery_stop_time', 19) AS TIMESTAMP) AS delivery_stop_time,
  ad->>'$.currency' AS currency,
  'https://adarchive.example/library/?id=' || CAST(id AS VARCHAR) AS snapshot_url,
  ad->>'$.page_id' AS page_id, ad->>'$.page_name' AS page_name,
  ad->>'$.funding_entity' AS funding_entity,
  TRY_CAST(ad->>'$.spend.lower_bound' AS BIGINT) AS spend_lower,
  TRY_CAST(ad->>'$.spend.upper_bound' AS BIGINT) AS spend_upper,
  TRY_CAST(ad->>'$.impressions.lower_bound' AS BIGINT) AS impressions_lower,
  TRY_CAST(ad->>'$.impressions.upper_bound' AS BIGINT) AS impressions_upper
FROM sightings WHERE id IS NOT NULL
