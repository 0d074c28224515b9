WITH {{_sightings}},
seen AS (SELECT DISTINCT batch_id, id FROM sightings WHERE id IS NOT NULL),
first_seen AS (SELECT id, min(batch_id) AS first_batch FROM seen GROUP BY id),
live AS (SELECT id FROM ads WHERE active IS DISTINCT FROM false),
polls_landed AS (
  SELECT batch_id, count(*) FILTER (WHERE json_extract(body, '$.error') IS NOT NULL) AS errors
  FROM counted GROUP BY batch_id
)
SELECT p.batch_id,
  (SELECT count(*) FROM seen s WHERE s.batch_id = p.batch_id) AS sighted,
  (SELECT count(*) FROM seen s JOIN first_seen f ON f.id = s.id
    WHERE s.batch_id = p.batch_id AND f.first_batch = p.batch_id AND s.id NOT IN (SELECT id FROM ads)) AS new_ads,
  (SELECT count(*) FROM ads a WHERE a.active IS DISTINCT FROM false
    AND a.id NOT IN (SELECT id FROM seen s WHERE s.batch_id = p.batch_id)) AS missing_live,
  p.errors
FROM polls_landed p
