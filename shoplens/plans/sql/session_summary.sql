-- One row per session with its span and what was done in it.
WITH kinds AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids <> '' THEN 'order' WHEN pay_category_ids <> '' THEN 'pay' END AS kind
  FROM visit_action)
SELECT user_id, session_id, min(action_time) AS started, max(action_time) AS ended,
  epoch(CAST(max(action_time) AS TIMESTAMP))::BIGINT - epoch(CAST(min(action_time) AS TIMESTAMP))::BIGINT AS duration_s,
  count(*) AS actions, count(DISTINCT page_id) AS pages, count(search_keyword) AS searches,
  count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'order') AS orders, count(*) FILTER (kind = 'pay') AS pays
FROM kinds GROUP BY user_id, session_id
