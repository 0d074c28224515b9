SELECT funding_entity, affiliation_party, affiliation_brexit FROM funding_entity_affiliations
WHERE funding_entity IS NOT NULL
