-- Valid clicks of users not on the fixed blacklist.
WITH {ad_clicks}
SELECT ts, day, area, city, user_id, ads_id FROM ad_clicks
WHERE user_id NOT IN (SELECT user_id FROM blocked_user)
