WITH {{_sightings}}
SELECT s.landing_id, s.position, s.id AS ad_id, r.value->>'$.region' AS region,
  TRY_CAST(r.value->>'$.percentage' AS DOUBLE) AS percentage
FROM sightings s, json_each(s.ad, '$.region_distribution') r WHERE s.id IS NOT NULL
