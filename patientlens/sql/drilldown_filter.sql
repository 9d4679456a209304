-- Analyst's drill-down with every filter at 'All'.
WITH {patients},
{thresholds},
{results}
SELECT DISTINCT PatientID, Country, Age, CancerStage, TumorSize, SurvivalRate, TreatmentType, AnomalyType FROM res
