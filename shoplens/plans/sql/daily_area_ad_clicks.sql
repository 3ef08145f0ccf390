-- Valid clicks per day, area and ad.
WITH {ad_clicks}
SELECT day, area, ads_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL
