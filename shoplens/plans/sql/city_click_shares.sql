-- Each city's clicks and share of its area and product.
WITH {clicks}, c AS (SELECT area, click_product_id, city_name, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY area, click_product_id) AS share FROM c
