SELECT funding_entity, sum(spend_upper) AS total_spend_upper, count(*) AS ads FROM ads
WHERE funding_entity IS NOT NULL
  AND funding_entity NOT IN (SELECT funding_entity FROM funding_entity_affiliations
                             WHERE funding_entity IS NOT NULL
                               AND (affiliation_party IS NOT NULL OR affiliation_brexit IS NOT NULL))
GROUP BY funding_entity HAVING sum(spend_upper) > 100000
