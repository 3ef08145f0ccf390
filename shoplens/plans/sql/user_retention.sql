-- How many of the users first seen on each day are active some days later.
WITH active AS (SELECT DISTINCT user_id, CAST(date AS DATE) AS d FROM visit_action),
firsts AS (SELECT user_id, min(d) AS f FROM active GROUP BY user_id),
sizes AS (SELECT f, count(*) AS users FROM firsts GROUP BY f)
SELECT CAST(f AS VARCHAR) AS first_day, CAST(d - f AS INTEGER) AS days_later, users, count(*) AS active_users, count(*) / users AS rate
FROM active JOIN firsts USING (user_id) JOIN sizes USING (f) GROUP BY f, d, users
