WITH merged AS (
  SELECT batch_id, max(closed_at) AS merged_at FROM walk_closings GROUP BY batch_id
),
timed AS (
  SELECT p.*, l.landed_at, m.merged_at, l.landed_at > m.merged_at AS late
  FROM ad_pages p JOIN page_landings l USING (landing_id) JOIN merged m ON m.batch_id = p.batch_id
),
seen AS (
  SELECT t.landing_id, t.batch_id, t.late,
    TRY_CAST(NULLIF(regexp_extract(e.value->>'$.ad_snapshot_url', 'id=(\d+)&', 1), '') AS BIGINT) AS ad_id
  FROM timed t, json_each(t.body, '$.data') e
)
SELECT t.landing_id, t.batch_id, t.term, t.page_no, t.landed_at, t.merged_at,
  EXISTS (SELECT 1 FROM timed o WHERE NOT o.late AND o.batch_id = t.batch_id AND o.term = t.term AND o.page_no = t.page_no) AS repeated,
  (SELECT count(*) FROM seen s WHERE s.landing_id = t.landing_id) AS sightings,
  (SELECT count(DISTINCT s.ad_id) FROM seen s WHERE s.landing_id = t.landing_id
     AND NOT EXISTS (SELECT 1 FROM seen o WHERE NOT o.late AND o.batch_id = s.batch_id AND o.ad_id = s.ad_id)) AS missed_ads
FROM timed t WHERE t.late
