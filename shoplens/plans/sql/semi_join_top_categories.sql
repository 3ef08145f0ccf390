-- The October cohort's clicks on its ten leading categories.
WITH src AS (
  SELECT a.* FROM visit_action a JOIN user_profile u ON a.user_id = u.user_id
  WHERE a.date BETWEEN '2026-10-03' AND '2026-10-28' AND u.age BETWEEN 20 AND 50),
{occurrences},
top AS (
  SELECT category_id FROM occ GROUP BY category_id
  ORDER BY count(*) FILTER (WHERE kind = 'click') DESC, count(*) FILTER (WHERE kind = 'order') DESC,
           count(*) FILTER (WHERE kind = 'pay') DESC, category_id LIMIT 10)
SELECT session_id, category_id FROM occ WHERE kind = 'click' AND category_id IN (SELECT category_id FROM top)
