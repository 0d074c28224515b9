SELECT DISTINCT a.id, t.term FROM ads a JOIN (SELECT DISTINCT term FROM search_terms WHERE term IS NOT NULL) t
  ON contains(lower(a.creative_body), lower(t.term))
WHERE a.creative_body IS NOT NULL AND a.creative_body <> '' AND a.active IS DISTINCT FROM false
