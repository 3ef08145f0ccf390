-- Shared by the fraud reports: each user's ban batch, replayed over 5-second arrival batches.
counts AS (SELECT user_id, day, ads_id, batch, count(*) AS n FROM ad_clicks GROUP BY ALL),
running AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id, day, ads_id ORDER BY batch
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM counts WHERE user_id NOT IN (SELECT user_id FROM blocked_user)),
bans AS (
  SELECT DISTINCT user_id, CAST(NULL AS BIGINT) AS ban_batch, true AS from_start FROM blocked_user
  UNION ALL
  SELECT user_id, min(batch), false FROM running WHERE run >= 100 GROUP BY user_id),
accepted AS (
  SELECT c.*, b.user_id IS NOT NULL AS banned FROM ad_clicks c LEFT JOIN bans b ON c.user_id = b.user_id
  WHERE b.user_id IS NULL OR (NOT b.from_start AND c.batch <= b.ban_batch))
