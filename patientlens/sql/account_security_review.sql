-- Changes, bulk changes, sign-ins, exports and lockout of every account.
WITH {lockouts},
entries AS (SELECT DISTINCT * FROM audit_trail),
events AS (SELECT DISTINCT ON (EventID) * FROM user_activity),
bulk AS (SELECT ActionBy FROM entries GROUP BY ActionBy, TableName, ActionType, CAST(ActionDate AS DATE) HAVING count(*) > 10)
SELECT Account, (SELECT count(*) FROM entries WHERE ActionBy = Account) AS Changes,
       (SELECT count(*) FROM bulk WHERE ActionBy = Account) AS BulkGroups,
       (SELECT count(*) FROM events WHERE UserName = Account AND Action = 'login' AND NOT Success) AS FailedLogins,
       (SELECT count(*) FROM events WHERE UserName = Account AND Action = 'export') AS Exports,
       LockedAt, (SELECT count(*) FROM entries WHERE ActionBy = Account AND ActionDate > LockedAt) AS ChangesAfterLock
FROM (SELECT ActionBy AS Account FROM entries UNION SELECT UserName FROM events) LEFT JOIN locks ON UserName = Account
