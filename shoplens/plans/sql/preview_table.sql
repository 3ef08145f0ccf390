-- The city dimension, at most one hundred rows.
SELECT city_id, city_name, area FROM city_dim LIMIT 100
