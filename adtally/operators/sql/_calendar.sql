cal AS (
  SELECT CAST(unnest(generate_series(lo, hi - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT min(CAST(delivery_start_time AS DATE)) AS lo,
               max(CAST(delivery_stop_time AS DATE)) AS hi FROM ads) b
  WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo < hi
)
