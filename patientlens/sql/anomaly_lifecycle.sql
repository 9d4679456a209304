-- When each patient's anomaly appeared and was cleared.
WITH {records},
{episodes}
SELECT * FROM episodes
