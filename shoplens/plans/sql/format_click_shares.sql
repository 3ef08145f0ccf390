-- Each city's share of its area and product as a two-decimal percentage.
WITH {clicks}, c AS (SELECT area, click_product_id, city_name, count(*) AS n FROM clicks GROUP BY ALL),
ct AS (SELECT *, sum(n) OVER (PARTITION BY area, click_product_id) AS t FROM c),
h AS (SELECT *, CAST((20000 * n + t) // (2 * t) AS BIGINT) AS h FROM ct)
SELECT area, click_product_id, city_name, printf('%d.%02d', h // 100, h % 100) AS pct FROM h
