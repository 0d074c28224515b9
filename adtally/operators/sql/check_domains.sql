SELECT funding_entity, affiliation_party, affiliation_brexit FROM funding_entity_affiliations
WHERE (affiliation_party IS NOT NULL
       AND affiliation_party NOT IN ('conservative', 'labour', 'libdem', 'green', 'brexit', 'snp', 'plaid'))
   OR (affiliation_brexit IS NOT NULL AND affiliation_brexit NOT IN ('leave', 'remain', 'neutral'))
