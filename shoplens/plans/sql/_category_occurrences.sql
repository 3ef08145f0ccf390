-- Shared by the category reports: one row per (action, category of its kind).
occ AS (
  SELECT session_id, kind, unnest(category_ids) AS category_id FROM (
    SELECT session_id,
      CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
           WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN 'order'
           WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN 'pay' END AS kind,
      CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN [CAST(click_category_id AS VARCHAR)]
           WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
           WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') END AS category_ids
    FROM src) WHERE kind IS NOT NULL)
