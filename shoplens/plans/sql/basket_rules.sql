-- Pairs of ordered products and the third one that goes with them.
WITH o AS (SELECT DISTINCT * FROM visit_action WHERE order_product_ids IS NOT NULL),
n AS (SELECT row_number() OVER () AS id, order_product_ids AS ids FROM o),
i AS (SELECT DISTINCT id, p FROM (SELECT id, unnest(string_split(ids, ',')) AS p FROM n) WHERE p <> ''),
two AS (SELECT a.p AS a, b.p AS b, count(*) AS c FROM i a JOIN i b ON a.id = b.id AND a.p < b.p GROUP BY ALL),
one AS (SELECT p, count(*) AS c FROM i GROUP BY p),
three AS (SELECT a.p AS a, b.p AS b, c.p AS c, count(*) AS orders FROM i a JOIN i b ON a.id = b.id AND a.p < b.p
          JOIN i c ON c.id = a.id AND c.p <> a.p AND c.p <> b.p GROUP BY ALL HAVING count(*) >= 2)
SELECT three.a AS product_a, three.b AS product_b, three.c AS product_c, orders, orders / two.c AS confidence,
  (orders / two.c) / (one.c / (SELECT count(*) FROM n)) AS lift
FROM three JOIN two ON two.a = three.a AND two.b = three.b JOIN one ON one.p = three.c
