SELECT id, count(*) AS copies FROM ads GROUP BY id HAVING count(*) > 1
