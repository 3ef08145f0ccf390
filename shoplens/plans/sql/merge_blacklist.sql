-- The existing blacklist merged with the threshold offenders.
WITH {ad_clicks}
SELECT user_id FROM blocked_user
UNION
SELECT user_id FROM ad_clicks GROUP BY day, user_id, ads_id HAVING count(*) >= 100
