SELECT num, count(*) AS ads FROM (SELECT id, count(*) AS num FROM ads GROUP BY id) GROUP BY num
