la AS (SELECT DISTINCT ON (EventID) * FROM user_activity WHERE Action = 'login' AND Success IS NOT NULL),
lo AS (SELECT UserName, EventTime, EventID, Success,
              row_number() OVER (PARTITION BY UserName ORDER BY EventTime, EventID) AS rn FROM la),
lr AS (SELECT *, rn - coalesce(max(CASE WHEN Success THEN rn END) OVER (PARTITION BY UserName ORDER BY EventTime, EventID
                                    ROWS UNBOUNDED PRECEDING), 0) AS run FROM lo),
locks AS (SELECT UserName, arg_min(EventTime, rn) AS LockedAt, arg_min(EventID, rn) AS LockEventID
          FROM lr WHERE run >= 3 GROUP BY UserName)
