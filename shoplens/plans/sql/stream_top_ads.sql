-- Top-three ad JSON per day and area after the whole stream.
WITH {ad_clicks}, c AS (SELECT day, area, ads_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ads_id) AS rn FROM c QUALIFY rn <= 3)
SELECT day, area, '[' || string_agg('{' || to_json(ads_id) || ':' || clicks || '}', ',' ORDER BY rn) || ']' AS top3
FROM t GROUP BY day, area
