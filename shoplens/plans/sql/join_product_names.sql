-- Ranked area products named from the catalog after ranking.
WITH {clicks}, p AS (SELECT area, click_product_id, count(*) AS clickcount FROM clicks GROUP BY ALL),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY clickcount DESC) AS INTEGER) AS rk FROM p QUALIFY rk <= 3)
SELECT k.area, pc.product_id, pc.product_name, k.clickcount, k.rk
FROM k JOIN product_catalog pc ON pc.product_id = k.click_product_id
