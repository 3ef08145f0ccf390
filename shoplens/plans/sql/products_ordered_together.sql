-- The five products most often ordered together with each product.
WITH orders AS (SELECT row_number() OVER () AS o, order_product_ids AS ids FROM visit_action WHERE order_product_ids IS NOT NULL),
items AS (SELECT DISTINCT o, p FROM (SELECT o, unnest(string_split(ids, ',')) AS p FROM orders) WHERE p <> ''),
pairs AS (SELECT a.p AS product_id, b.p AS partner_id, count(*) AS orders FROM items a JOIN items b ON a.o = b.o AND a.p <> b.p GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, partner_id) AS INTEGER) AS rn, partner_id, orders
FROM pairs QUALIFY rn <= 5
