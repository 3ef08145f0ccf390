-- The fraud job's counter hashes and blacklist set after the whole stream.
WITH {ad_clicks}, {fraud}
SELECT day AS hash_key, user_id || '_' || ads_id AS field, CAST(count(*) AS VARCHAR) AS value
FROM accepted GROUP BY day, user_id, ads_id
UNION ALL
SELECT 'blacklist', user_id, NULL FROM bans
