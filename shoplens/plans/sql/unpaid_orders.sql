-- Ordered products without a payment at the same or a later time.
WITH {actions},
o AS (SELECT user_id, action_time, unnest(string_split(order_product_ids, ',')) AS product_id FROM timed),
p AS (SELECT user_id, action_time, unnest(string_split(pay_product_ids, ',')) AS product_id FROM timed)
SELECT user_id, product_id, min(action_time) AS first_ordered, max(action_time) AS last_ordered FROM o
WHERE product_id <> '' AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND p.action_time >= o.action_time)
GROUP BY ALL
