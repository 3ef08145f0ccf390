-- Users listed during the fraud stream, with the (day, ad) counters that reached 100 by the listing batch.
WITH {ad_clicks}, {fraud}
SELECT CAST(DATE '1970-01-01' + CAST((b.ban_batch * 5) // 86400 AS INTEGER) AS VARCHAR) AS ban_day,
  c.user_id, b.ban_batch, c.day, c.ads_id, count(*) AS clicks
FROM ad_clicks c JOIN bans b ON c.user_id = b.user_id
WHERE NOT b.from_start AND c.batch <= b.ban_batch
GROUP BY ALL HAVING count(*) >= 100
