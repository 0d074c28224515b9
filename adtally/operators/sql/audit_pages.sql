WITH counted AS (
  SELECT * FROM ad_pages
  QUALIFY row_number() OVER (PARTITION BY batch_id, term, page_no ORDER BY landing_id) = 1
),
p AS (
  SELECT batch_id, term, term_no, page_no,
    json_extract(body, '$.error') IS NOT NULL AS is_error,
    body->>'$.error.message' AS message,
    coalesce(json_array_length(json_extract(body, '$.data')), 0) AS n_ads,
    json_extract(body, '$.data') IS NOT NULL AND body->>'$.paging.next' IS NULL AS ends_walk
  FROM counted
)
SELECT batch_id, term, min(term_no) AS term_no, count(*) AS pages, sum(n_ads) AS ads,
  max(CASE WHEN is_error THEN message END) AS error_message,
  NOT bool_or(is_error) AND arg_max(ends_walk, page_no) AS complete
FROM p GROUP BY batch_id, term
