-- The three ads with most clicks per day and area.
WITH {ad_clicks}, c AS (SELECT day, area, ads_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL)
SELECT day, area, CAST(row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ads_id) AS INTEGER) AS rn,
  ads_id, clicks
FROM c QUALIFY rn <= 3
