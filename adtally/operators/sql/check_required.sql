SELECT 'ads' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM ads
UNION ALL SELECT 'ads', 'capture_date_time', count(*) FILTER (WHERE capture_date_time IS NULL) FROM ads
UNION ALL SELECT 'ad_keywords', 'ad_id', count(*) FILTER (WHERE ad_id IS NULL) FROM ad_keywords
UNION ALL SELECT 'ad_keywords', 'keyword', count(*) FILTER (WHERE keyword IS NULL) FROM ad_keywords
UNION ALL SELECT 'ad_regions', 'ad_id', count(*) FILTER (WHERE ad_id IS NULL) FROM ad_regions
UNION ALL SELECT 'ad_regions', 'region', count(*) FILTER (WHERE region IS NULL) FROM ad_regions
UNION ALL SELECT 'ad_regions', 'percentage', count(*) FILTER (WHERE percentage IS NULL) FROM ad_regions
UNION ALL SELECT 'ad_demographics', 'ad_id', count(*) FILTER (WHERE ad_id IS NULL) FROM ad_demographics
UNION ALL SELECT 'ad_demographics', 'age', count(*) FILTER (WHERE age IS NULL) FROM ad_demographics
UNION ALL SELECT 'ad_demographics', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM ad_demographics
UNION ALL SELECT 'ad_demographics', 'percentage', count(*) FILTER (WHERE percentage IS NULL) FROM ad_demographics
UNION ALL SELECT 'exchange_rates', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM exchange_rates
UNION ALL SELECT 'exchange_rates', 'rate_date', count(*) FILTER (WHERE rate_date IS NULL) FROM exchange_rates
UNION ALL SELECT 'exchange_rates', 'gbp_value', count(*) FILTER (WHERE gbp_value IS NULL) FROM exchange_rates
