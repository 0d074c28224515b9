counted AS (
  SELECT * FROM ad_pages
  QUALIFY row_number() OVER (PARTITION BY batch_id, term, page_no ORDER BY landing_id) = 1
),
raw AS (
  SELECT c.landing_id, c.batch_id, c.term, c.term_no, c.page_no, c.fetched_at,
         CAST(e.key AS INTEGER) AS position, e.value AS ad
  FROM counted c, json_each(c.body, '$.data') e
),
sightings AS (
  SELECT *, ad->>'$.ad_snapshot_url' AS ad_snapshot_url,
         TRY_CAST(NULLIF(regexp_extract(ad->>'$.ad_snapshot_url', 'id=(\d+)&', 1), '') AS BIGINT) AS id
  FROM raw
)
