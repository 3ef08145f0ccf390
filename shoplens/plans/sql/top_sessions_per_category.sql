-- The ten sessions with most clicks per clicked category.
WITH c AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY ALL)
SELECT category_id, session_id, click_count,
  CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rn
FROM c QUALIFY rn <= 10
