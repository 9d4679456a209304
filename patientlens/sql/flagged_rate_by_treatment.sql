-- Distinct patients, flagged patients and flagged share per treatment type.
WITH {patients},
{thresholds},
{results},
pat AS (SELECT DISTINCT TreatmentType, ID FROM p WHERE ID IS NOT NULL),
fl AS (SELECT DISTINCT TreatmentType, PatientID AS ID FROM res WHERE PatientID IS NOT NULL)
SELECT pat.TreatmentType, CAST(count(*) AS BIGINT) AS Patients, CAST(count(fl.ID) AS BIGINT) AS Flagged,
       round(100.0 * count(fl.ID) / count(*), 2) AS RatePct
FROM pat LEFT JOIN fl ON pat.TreatmentType IS NOT DISTINCT FROM fl.TreatmentType AND pat.ID = fl.ID
GROUP BY pat.TreatmentType
