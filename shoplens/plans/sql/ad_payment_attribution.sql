-- Payments credited to the last ad that the user clicked in the day before.
WITH {ad_clicks},
paid AS (
  SELECT row_number() OVER () AS p, CAST(user_id AS VARCHAR) AS user_id, epoch_ms(CAST(action_time AS TIMESTAMP)) AS t
  FROM visit_action
  WHERE coalesce(click_category_id, -1) = -1 AND coalesce(order_category_ids, '') = '' AND pay_category_ids <> '' AND action_time IS NOT NULL),
credited AS (
  SELECT p, paid.user_id, ads_id FROM paid JOIN ad_clicks c ON c.user_id = paid.user_id AND c.ts BETWEEN t - 86400000 AND t
  QUALIFY row_number() OVER (PARTITION BY p ORDER BY ts DESC, ads_id) = 1),
per_ad AS (SELECT ads_id, count(*) AS payments, count(DISTINCT user_id) AS payers FROM credited GROUP BY ads_id)
SELECT ads_id, count(*) AS clicks, coalesce(any_value(payments), 0) AS payments, coalesce(any_value(payers), 0) AS payers
FROM ad_clicks LEFT JOIN per_ad USING (ads_id) GROUP BY ads_id
