-- Sessions split after more than 900 idle seconds.
WITH e AS (SELECT DISTINCT ON (EventID) * FROM user_activity),
o AS (SELECT UserName, EventTime, EventID,
            lag(EventTime) OVER (PARTITION BY UserName ORDER BY EventTime, EventID) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(EventTime) - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY UserName ORDER BY EventTime, EventID ROWS UNBOUNDED PRECEDING) AS sid FROM o),
sessions AS (SELECT UserName, min(EventTime) AS SessionStart, max(EventTime) AS SessionEnd,
                    CAST(count(*) AS BIGINT) AS Events FROM s GROUP BY UserName, sid)
SELECT * FROM sessions
