-- Runs of one user's clicks with at most 30 minutes between them.
WITH {ad_clicks},
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS new FROM ad_clicks),
v AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS clicks, count(DISTINCT ads_id) AS ads FROM v GROUP BY user_id, visit
