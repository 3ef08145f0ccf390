-- Product clicks per area and product.
WITH {clicks} SELECT area, click_product_id, count(*) AS clickcount FROM clicks GROUP BY ALL
