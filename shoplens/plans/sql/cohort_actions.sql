-- Actions of the October cohort: log dates 2026-10-03..2026-10-28, users aged 20..50.
SELECT a.* FROM visit_action a JOIN user_profile u ON a.user_id = u.user_id
WHERE a.date BETWEEN '2026-10-03' AND '2026-10-28' AND u.age BETWEEN 20 AND 50
