SELECT DISTINCT funding_entity, affiliation_party, affiliation_brexit FROM funding_entity_affiliations
