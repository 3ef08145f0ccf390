-- Accepted clicks per day, user and ad after the whole stream, with the user's ban.
WITH {ad_clicks}, {fraud}
SELECT day, user_id, ads_id, count(*) AS clicks, bool_or(banned) AS banned FROM accepted GROUP BY day, user_id, ads_id
