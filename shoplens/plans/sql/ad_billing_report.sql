-- Billable clicks per day and ad, without resent messages and blacklisted users.
WITH {ad_clicks},
listed AS (
  SELECT user_id FROM blocked_user
  UNION SELECT user_id FROM ad_clicks GROUP BY day, user_id, ads_id HAVING count(*) >= 100),
once AS (SELECT ts, day, area, city, user_id, ads_id, count(*) AS n FROM ad_clicks GROUP BY ALL)
SELECT day, ads_id, CAST(sum(n) AS BIGINT) AS messages, CAST(sum(n - 1) AS BIGINT) AS resent,
  count(*) FILTER (user_id IN (SELECT user_id FROM listed)) AS blocked,
  count(*) FILTER (user_id NOT IN (SELECT user_id FROM listed)) AS billable
FROM once GROUP BY day, ads_id
