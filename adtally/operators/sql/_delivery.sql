delivery AS (
  SELECT id AS ad_id, batch_id, delivery_start, delivery_end, currently_running,
         CAST(delivery_end - delivery_start + 1 AS BIGINT) AS days_running
  FROM (
    SELECT id, batch_id, CAST(delivery_start_time AS DATE) AS delivery_start,
      CASE WHEN active IS DISTINCT FROM false THEN
             CASE WHEN delivery_stop_time IS NULL OR CAST(delivery_stop_time AS DATE) > DATE '2019-12-06'
                  THEN DATE '2019-12-06' ELSE CAST(delivery_stop_time AS DATE) END
           WHEN became_inactive IS NULL THEN NULL
           WHEN delivery_stop_time IS NULL THEN CAST(became_inactive AS DATE)
           ELSE least(CAST(delivery_stop_time AS DATE), CAST(became_inactive AS DATE)) END AS delivery_end,
      (active IS DISTINCT FROM false)
        AND (delivery_stop_time IS NULL OR CAST(delivery_stop_time AS DATE) > DATE '2019-12-06') AS currently_running
    FROM ads) x
)
