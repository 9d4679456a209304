-- Administrator's view read from the database.
WITH {patients},
{thresholds},
{results}
SELECT DISTINCT PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, AnomalyType FROM res
