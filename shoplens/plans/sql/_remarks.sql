-- Shared by the remark reports: the city remark of every area and product.
c AS (SELECT area, click_product_id, city_name, count(*) AS n FROM clicks GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY area, click_product_id ORDER BY n DESC, city_name) AS rn FROM c),
g AS (SELECT area, click_product_id,
        max(city_name) FILTER (WHERE rn = 1) AS city1, coalesce(sum(n) FILTER (WHERE rn = 1), 0) AS n1,
        max(city_name) FILTER (WHERE rn = 2) AS city2, coalesce(sum(n) FILTER (WHERE rn = 2), 0) AS n2,
        sum(n) AS t FROM r GROUP BY ALL),
p AS (SELECT *, (20000 * n1 + t) // (2 * t) AS h1, (20000 * n2 + t) // (2 * t) AS h2,
             (20000 * (t - n1 - n2) + t) // (2 * t) AS h3 FROM g),
remarks AS (
  SELECT area, click_product_id,
    city1 || ' ' || printf('%d.%02d', h1 // 100, h1 % 100) || '%'
    || CASE WHEN n2 > 0 THEN ',' || city2 || ' ' || printf('%d.%02d', h2 // 100, h2 % 100) ELSE '' END
    || ',其他 ' || printf('%d.%02d', h3 // 100, h3 % 100) AS remark
  FROM p)
