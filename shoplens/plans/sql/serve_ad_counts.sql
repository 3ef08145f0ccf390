-- Dashboard totals as entries of the serving hash 'date:area:city:ads'.
WITH {ad_clicks}
SELECT 'date:area:city:ads' AS hash_key, day || ':' || area || ':' || city || ':' || ads_id AS field,
  CAST(count(*) AS VARCHAR) AS value
FROM ad_clicks GROUP BY day, area, city, ads_id
