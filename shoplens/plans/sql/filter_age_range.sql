-- User profiles aged 20 to 50, both included; a null age never qualifies.
SELECT * FROM user_profile WHERE age BETWEEN 20 AND 50
