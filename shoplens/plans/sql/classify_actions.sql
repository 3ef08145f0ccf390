-- Each click, order or payment with the category ids of its kind.
WITH k AS (
  SELECT session_id,
    CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN 'order'
         WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN 'pay' END AS kind,
    click_category_id, order_category_ids, pay_category_ids
  FROM visit_action)
SELECT session_id, kind,
  CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
            WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
            ELSE list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') END AS category_ids
FROM k WHERE kind IS NOT NULL
