fetched AS (
  SELECT f.fetch_id, f.fetched_at, CAST(d.key AS DATE) AS rate_date, c.key AS currency,
    CAST(c.value AS DOUBLE) AS gbp_value, CAST(f.body->>'$.end_at' AS DATE) AS end_at
  FROM rate_fetches f, json_each(f.body, '$.rates') d, json_each(d.value) c
)
