SELECT creative_body, creative_link_caption, creative_link_description, creative_link_title,
  count(*) AS ads, count(DISTINCT funding_entity) AS funders,
  count(*) FILTER (WHERE funding_entity IS NULL) AS anonymous_ads,
  sum(spend_upper) AS total_spend_upper, min(delivery_start_time) AS first_start
FROM ads GROUP BY creative_body, creative_link_caption, creative_link_description, creative_link_title
HAVING count(*) >= 2
