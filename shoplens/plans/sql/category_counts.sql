-- Click, order and payment counts per category.
WITH src AS (SELECT * FROM visit_action),
{occurrences}
SELECT category_id,
  count(*) FILTER (WHERE kind = 'click') AS click_count,
  count(*) FILTER (WHERE kind = 'order') AS order_count,
  count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM occ GROUP BY category_id
