SELECT count(*) AS large_funders FROM (
  SELECT a.funding_entity FROM ads a LEFT JOIN funding_entity_affiliations f
    ON f.funding_entity = a.funding_entity AND (f.affiliation_party IS NOT NULL OR f.affiliation_brexit IS NOT NULL)
  GROUP BY a.funding_entity HAVING sum(a.spend_upper) > 10000)
