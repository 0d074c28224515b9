SELECT funding_entity, max(affiliation_party) AS affiliation_party, max(affiliation_brexit) AS affiliation_brexit
FROM funding_entity_affiliations GROUP BY funding_entity
