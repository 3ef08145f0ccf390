-- Dashboard totals after a stopped and resumed stream.
WITH {ad_clicks}
SELECT day, area, city, ads_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL
