-- Distinct dashboard keys packed into colon-joined fields and unpacked again.
WITH {ad_clicks}, k AS (SELECT DISTINCT day, area, city, ads_id FROM ad_clicks),
f AS (SELECT *, day || ':' || area || ':' || city || ':' || ads_id AS field FROM k)
SELECT day, area, city, ads_id, field,
  string_split(field, ':')[1] AS day2, string_split(field, ':')[2] AS area2,
  string_split(field, ':')[3] AS city2, string_split(field, ':')[4] AS ads2
FROM f
