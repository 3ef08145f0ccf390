-- Top-three ad JSON per day and area as entries of the per-day serving hashes.
WITH {ad_clicks}, c AS (SELECT day, area, ads_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ads_id) AS rn FROM c QUALIFY rn <= 3)
SELECT 'top3_ads_per_day:' || day AS hash_key, area AS field,
  '[' || string_agg('{' || to_json(ads_id) || ':' || clicks || '}', ',' ORDER BY rn) || ']' AS value
FROM t GROUP BY day, area
