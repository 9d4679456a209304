-- What a viewer sees of fewer than 5 patients.
WITH {patients},
{thresholds},
{results}
SELECT Country, Age, CancerStage, TreatmentType, count(DISTINCT PatientID) AS Patients
FROM res GROUP BY ALL HAVING count(DISTINCT PatientID) BETWEEN 1 AND 4
