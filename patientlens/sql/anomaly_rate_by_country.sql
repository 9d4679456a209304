-- Distinct patients, flagged patients and flagged share per country.
WITH {patients},
{thresholds},
{results},
pat AS (SELECT DISTINCT Country, ID FROM p WHERE ID IS NOT NULL),
fl AS (SELECT DISTINCT Country, PatientID AS ID FROM res WHERE PatientID IS NOT NULL)
SELECT pat.Country, CAST(count(*) AS BIGINT) AS Patients, CAST(count(fl.ID) AS BIGINT) AS Flagged,
       round(100.0 * count(fl.ID) / count(*), 2) AS RatePct
FROM pat LEFT JOIN fl ON pat.Country IS NOT DISTINCT FROM fl.Country AND pat.ID = fl.ID
GROUP BY pat.Country
