-- The user profiles as written to the managed table.
SELECT * FROM user_profile
