SELECT s.spend, s.funding_entity, l.affiliation_party, l.affiliation_brexit
FROM (SELECT funding_entity, sum(spend_upper) AS spend FROM ads GROUP BY funding_entity) s
LEFT JOIN (SELECT funding_entity, max(affiliation_party) AS affiliation_party,
                  max(affiliation_brexit) AS affiliation_brexit
           FROM funding_entity_affiliations WHERE funding_entity IS NOT NULL GROUP BY funding_entity) l
  ON l.funding_entity = s.funding_entity
ORDER BY s.spend NULLS FIRST, s.funding_entity NULLS FIRST
