SELECT a.id, a.funding_entity, f.affiliation_party, f.affiliation_brexit
FROM ads a LEFT JOIN funding_entity_affiliations f ON f.funding_entity = a.funding_entity
