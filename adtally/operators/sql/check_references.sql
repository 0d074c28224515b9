SELECT 'ad_regions' AS table_name, ad_id, count(*) AS rows FROM ad_regions
WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT id FROM ads WHERE id IS NOT NULL) GROUP BY ad_id
UNION ALL
SELECT 'ad_demographics', ad_id, count(*) FROM ad_demographics
WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT id FROM ads WHERE id IS NOT NULL) GROUP BY ad_id
