WITH {{_sightings}}
SELECT s.landing_id, s.position, s.id AS ad_id, r.value->>'$.age' AS age, r.value->>'$.gender' AS gender,
  TRY_CAST(r.value->>'$.percentage' AS DOUBLE) AS percentage
FROM sightings s, json_each(s.ad, '$.demographic_distribution') r WHERE s.id IS NOT NULL
