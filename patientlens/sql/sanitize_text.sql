-- Account names without the sign-in form's forbidden characters.
SELECT EventID, UserName, regexp_replace(UserName, '["#$%&''()*+,;-]', '', 'g') AS Cleaned FROM user_activity
