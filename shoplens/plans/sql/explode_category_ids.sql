-- Order and payment list tokens, one row each with their position among non-empty tokens.
WITH l AS (
  SELECT session_id, 'order' AS kind, list_filter(string_split(order_category_ids, ','), lambda x: x <> '') AS ids
  FROM visit_action WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT session_id, 'pay', list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')
  FROM visit_action WHERE pay_category_ids IS NOT NULL)
SELECT session_id, kind, ids[i] AS category_id, CAST(i AS INTEGER) AS pos
FROM l, generate_series(1, len(ids)) AS g(i) WHERE len(ids) > 0
