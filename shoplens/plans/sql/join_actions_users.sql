-- Visit actions joined to every profile row of their user, action columns only.
SELECT a.* FROM visit_action a JOIN user_profile u ON a.user_id = u.user_id
