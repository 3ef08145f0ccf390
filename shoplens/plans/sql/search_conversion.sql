-- Sessions per search term, and those with a later click, order or payment.
WITH {actions},
s AS (SELECT lower(trim(search_keyword, ' ')) AS term, user_id, session_id, min(action_time) AS since
      FROM timed WHERE trim(search_keyword, ' ') <> '' GROUP BY ALL)
SELECT term, count(DISTINCT (s.user_id, s.session_id)) AS sessions,
  count(DISTINCT (s.user_id, s.session_id)) FILTER (kind = 'click' AND action_time > since) AS clicked,
  count(DISTINCT (s.user_id, s.session_id)) FILTER (kind = 'order' AND action_time > since) AS ordered,
  count(DISTINCT (s.user_id, s.session_id)) FILTER (kind = 'pay' AND action_time > since) AS paid
FROM s JOIN timed USING (user_id, session_id) GROUP BY term
