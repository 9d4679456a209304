-- Every version of each patient's record with the period in which it held.
WITH {records},
{history}
SELECT * FROM history
