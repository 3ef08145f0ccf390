-- The blacklist the fraud stream reaches, with each ban's batch and UTC day.
WITH {ad_clicks}, {fraud}
SELECT user_id, ban_batch,
  CAST(DATE '1970-01-01' + CAST((ban_batch * 5) // 86400 AS INTEGER) AS VARCHAR) AS ban_day
FROM bans
