WITH {{_daily}},
spent AS (
  SELECT ad_id, CAST(date_trunc('week', delivery_day) AS DATE) AS week_start, sum(spend_gbp_mid) AS spend FROM daily GROUP BY ALL
),
totals AS (SELECT week_start, sum(spend) AS total FROM spent GROUP BY week_start HAVING sum(spend) > 0),
used AS (
  SELECT DISTINCT id AS ad_id,
    unnest(regexp_extract_all(lower(coalesce(creative_body, '') || ' ' || coalesce(transcript, '')), '\p{L}+')) AS word
  FROM ads LEFT JOIN ad_transcripts t ON t.ad_id = id
),
shares AS (
  SELECT week_start, word, count(*) AS ads, coalesce(sum(spend), 0) / any_value(total) AS share
  FROM spent JOIN used USING (ad_id) JOIN totals USING (week_start) GROUP BY week_start, word
),
rises AS (
  SELECT s.*, coalesce(p.share, 0) AS previous_share, s.share - coalesce(p.share, 0) AS rise
  FROM shares s LEFT JOIN shares p ON p.word = s.word AND p.week_start = s.week_start - 7
  WHERE s.week_start - 7 IN (SELECT week_start FROM totals)
)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY round(rise, 12) DESC, word COLLATE "binary") AS INTEGER) AS word_rank,
  word, ads, share, previous_share, rise
FROM rises WHERE round(rise, 12) > 0 QUALIFY word_rank <= 20
