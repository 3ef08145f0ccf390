-- Top three ads per day and area, without clicks that arrive after a message dated a day past their day's end.
WITH {ad_clicks}, e AS (SELECT *, ts // 86400000 AS event_day, epoch_us(arrival_ts) AS arrived FROM ad_clicks),
firsts AS (SELECT event_day, min(arrived) AS arrived FROM e WHERE ts * 1000 <= arrived GROUP BY event_day),
c AS (SELECT day, area, ads_id, count(*) AS clicks FROM e
      LEFT JOIN (SELECT d.event_day, min(f.arrived) AS ended FROM (SELECT DISTINCT event_day FROM e) d
                 JOIN firsts f ON f.event_day >= d.event_day + 2 GROUP BY d.event_day) USING (event_day)
      WHERE ended IS NULL OR arrived <= ended GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ads_id) AS rn FROM c QUALIFY rn <= 3)
SELECT day, area, '[' || string_agg('{' || to_json(ads_id) || ':' || clicks || '}', ',' ORDER BY rn) || ']' AS top3
FROM t GROUP BY day, area
