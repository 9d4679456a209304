-- Scatter points of the unfiltered analyst view.
WITH {patients},
{thresholds},
{results},
vn AS (SELECT DISTINCT PatientID, Country, Age, CancerStage, TumorSize, SurvivalRate, TreatmentType, AnomalyType FROM res)
SELECT TumorSize, SurvivalRate, AnomalyType FROM vn
