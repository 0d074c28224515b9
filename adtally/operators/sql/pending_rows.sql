SELECT 'ads' AS table_name, id AS ad_id, batch_id FROM ads WHERE batch_id > 20
UNION ALL SELECT 'ad_keywords', ad_id, batch_id FROM ad_keywords WHERE batch_id > 20
UNION ALL SELECT 'ad_regions', ad_id, batch_id FROM ad_regions WHERE batch_id > 20
UNION ALL SELECT 'ad_demographics', ad_id, batch_id FROM ad_demographics WHERE batch_id > 20
