-- Distinct intake rows that cannot be loaded, with their reasons.
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT ID, CAST(Copies AS BIGINT) AS Copies, Reasons FROM gate WHERE len(Reasons) > 0
