-- The October cohort's ten leading categories.
WITH src AS (
  SELECT a.* FROM visit_action a JOIN user_profile u ON a.user_id = u.user_id
  WHERE a.date BETWEEN '2026-10-03' AND '2026-10-28' AND u.age BETWEEN 20 AND 50),
{occurrences}
SELECT '01' AS task_id, category_id,
  count(*) FILTER (WHERE kind = 'click') AS click_count,
  count(*) FILTER (WHERE kind = 'order') AS order_count,
  count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM occ GROUP BY category_id
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
