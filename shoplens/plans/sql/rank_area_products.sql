-- Products ranked by clicks per area, ranks 1 to 3, ties kept.
WITH {clicks}, p AS (SELECT area, click_product_id, count(*) AS clickcount FROM clicks GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY clickcount DESC) AS INTEGER) AS rk FROM p QUALIFY rk <= 3
