-- The exported results read back, key column named ID.
WITH {patients},
{thresholds},
{results}
SELECT * RENAME (PatientID AS ID) FROM res
