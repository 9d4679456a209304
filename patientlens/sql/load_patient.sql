-- The Patient table.
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT ID AS PatientID, Country, Age, Gender FROM acc
