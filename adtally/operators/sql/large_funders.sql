SELECT funding_entity, sum(spend_upper) AS total_spend_upper FROM ads
WHERE funding_entity IS NOT NULL GROUP BY funding_entity HAVING sum(spend_upper) > 10000
