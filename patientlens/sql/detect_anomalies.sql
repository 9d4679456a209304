-- Bag union of the seven rules.
WITH {patients},
{thresholds},
{results}
SELECT * FROM res
