SELECT 'duplicate_id' AS "check", 'ads' AS table_name, id AS ref_id, CAST(count(*) AS VARCHAR) AS detail
FROM ads GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'missing_required', 'ads', id, 'id' FROM ads WHERE id IS NULL
UNION ALL SELECT 'missing_required', 'ads', id, 'capture_date_time' FROM ads WHERE capture_date_time IS NULL
UNION ALL SELECT 'missing_required', 'ad_regions', ad_id, 'ad_id' FROM ad_regions WHERE ad_id IS NULL
UNION ALL SELECT 'missing_required', 'ad_regions', ad_id, 'region' FROM ad_regions WHERE region IS NULL
UNION ALL SELECT 'missing_required', 'ad_regions', ad_id, 'percentage' FROM ad_regions WHERE percentage IS NULL
UNION ALL SELECT 'missing_required', 'ad_demographics', ad_id, 'ad_id' FROM ad_demographics WHERE ad_id IS NULL
UNION ALL SELECT 'missing_required', 'ad_demographics', ad_id, 'age' FROM ad_demographics WHERE age IS NULL
UNION ALL SELECT 'missing_required', 'ad_demographics', ad_id, 'gender' FROM ad_demographics WHERE gender IS NULL
UNION ALL SELECT 'missing_required', 'ad_demographics', ad_id, 'percentage' FROM ad_demographics WHERE percentage IS NULL
UNION ALL SELECT DISTINCT 'orphan_share', 'ad_regions', ad_id, CAST(NULL AS VARCHAR) FROM ad_regions
  WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT id FROM ads WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'orphan_share', 'ad_demographics', ad_id, CAST(NULL AS VARCHAR) FROM ad_demographics
  WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT id FROM ads WHERE id IS NOT NULL)
UNION ALL SELECT 'bad_party', 'funding_entity_affiliations', CAST(NULL AS BIGINT), affiliation_party
  FROM funding_entity_affiliations WHERE affiliation_party IS NOT NULL
  AND affiliation_party NOT IN ('conservative', 'labour', 'libdem', 'green', 'brexit', 'snp', 'plaid')
UNION ALL SELECT 'bad_stance', 'funding_entity_affiliations', CAST(NULL AS BIGINT), affiliation_brexit
  FROM funding_entity_affiliations WHERE affiliation_brexit IS NOT NULL
  AND affiliation_brexit NOT IN ('leave', 'remain', 'neutral')
