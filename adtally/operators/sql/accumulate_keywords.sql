WITH {{_sightings}}
SELECT ad_id, keyword, batch_id FROM ad_keywords
UNION ALL
SELECT id, term, min(batch_id) FROM sightings s
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ad_keywords k WHERE k.ad_id = s.id AND k.keyword = s.term)
GROUP BY id, term
