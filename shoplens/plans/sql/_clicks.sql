-- Shared by the area reports: product clicks in known cities.
clicks AS (
  SELECT c.area, a.click_product_id, c.city_name
  FROM visit_action a JOIN city_dim c ON a.city_id = c.city_id
  WHERE a.click_product_id > 0)
