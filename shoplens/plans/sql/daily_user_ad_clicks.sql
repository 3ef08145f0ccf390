-- Valid clicks per day, user and ad.
WITH {ad_clicks}
SELECT day, user_id, ads_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL
