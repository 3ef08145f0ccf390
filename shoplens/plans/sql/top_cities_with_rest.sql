-- The two cities with most clicks per area and product, and the rest.
WITH {clicks}, c AS (SELECT area, click_product_id, city_name, count(*) AS n FROM clicks GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY area, click_product_id ORDER BY n DESC, city_name) AS rn FROM c)
SELECT area, click_product_id,
  max(city_name) FILTER (WHERE rn = 1) AS city1, CAST(coalesce(sum(n) FILTER (WHERE rn = 1), 0) AS BIGINT) AS n1,
  max(city_name) FILTER (WHERE rn = 2) AS city2, CAST(coalesce(sum(n) FILTER (WHERE rn = 2), 0) AS BIGINT) AS n2,
  CAST(sum(n) - coalesce(sum(n) FILTER (WHERE rn <= 2), 0) AS BIGINT) AS rest,
  CAST(sum(n) AS BIGINT) AS total
FROM r GROUP BY area, click_product_id
