-- Every listed user with the batch after which they were listed.
WITH {ad_clicks}, {fraud}
SELECT user_id, ban_batch FROM bans
