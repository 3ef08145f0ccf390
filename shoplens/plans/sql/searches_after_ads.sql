-- Searches within ten minutes after a click, once for each ad.
WITH {ad_clicks},
s AS (SELECT row_number() OVER () AS id, CAST(user_id AS VARCHAR) AS user_id, lower(trim(search_keyword, ' ')) AS term,
        epoch_ms(CAST(action_time AS TIMESTAMP)) AS ms
      FROM visit_action WHERE action_time IS NOT NULL AND trim(search_keyword, ' ') <> ''),
m AS (SELECT DISTINCT s.*, c.ads_id FROM s JOIN ad_clicks c ON s.user_id = c.user_id AND s.ms BETWEEN c.ts AND c.ts + 600000)
SELECT ads_id, term, count(*) AS searches, count(DISTINCT user_id) AS users FROM m GROUP BY ALL
