SELECT (SELECT coalesce(max(id), 0) FROM polls) AS latest_poll, max(batch_id) AS latest_ads_batch,
  min(CAST(delivery_start_time AS DATE)) AS earliest_start, max(CAST(delivery_stop_time AS DATE)) AS latest_stop
FROM ads
