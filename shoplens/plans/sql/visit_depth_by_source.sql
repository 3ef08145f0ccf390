-- Sessions by the last ad clicked before them.
WITH {ad_clicks},
s AS (SELECT CAST(user_id AS VARCHAR) AS user_id, session_id, epoch_ms(CAST(min(action_time) AS TIMESTAMP)) AS started,
        count(DISTINCT page_id) AS pages,
        count(*) FILTER ((click_category_id IS NULL OR click_category_id = -1) AND order_category_ids <> '') AS orders
      FROM visit_action GROUP BY ALL),
c AS (SELECT user_id, ts, min(ads_id) AS ads_id FROM ad_clicks GROUP BY ALL),
j AS (SELECT s.*, c.ads_id FROM s ASOF LEFT JOIN c ON s.user_id = c.user_id AND s.started > c.ts)
SELECT coalesce(ads_id, '') AS source, count(*) AS sessions, avg(pages) AS pages_per_session, avg(orders) AS orders_per_session
FROM j GROUP BY 1
