-- Clicks per category and session.
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
FROM visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY ALL
