-- Users with at least 100 valid clicks on one ad on one day.
WITH {ad_clicks}
SELECT DISTINCT user_id FROM (
  SELECT user_id FROM ad_clicks GROUP BY day, user_id, ads_id HAVING count(*) >= 100)
