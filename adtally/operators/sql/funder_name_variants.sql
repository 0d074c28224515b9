WITH spelling AS (
  SELECT funding_entity, count(*) AS ads, sum(spend_upper) AS spend FROM ads
  WHERE funding_entity IS NOT NULL GROUP BY funding_entity
),
labels AS (
  SELECT funding_entity, list(DISTINCT affiliation_party) FILTER (WHERE affiliation_party IS NOT NULL) AS parties
  FROM funding_entity_affiliations
  WHERE funding_entity IS NOT NULL AND (affiliation_party IS NOT NULL OR affiliation_brexit IS NOT NULL)
  GROUP BY funding_entity
)
SELECT regexp_replace(trim(regexp_replace(lower(s.funding_entity), '\s+', ' ', 'g')), '^paid for by ', '') AS canonical_name,
  list_sort(list(s.funding_entity)) AS spellings, sum(s.ads) AS ads, sum(s.spend) AS total_spend_upper,
  count(l.funding_entity) AS labelled_spellings,
  list_sort(list_distinct(flatten(list(coalesce(l.parties, []))))) AS parties
FROM spelling s LEFT JOIN labels l ON l.funding_entity = s.funding_entity
GROUP BY 1 HAVING count(*) > 1
