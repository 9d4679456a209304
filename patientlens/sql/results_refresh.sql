-- The stored results after a refresh: the detection results.
WITH {patients},
{thresholds},
{results}
SELECT * FROM res
