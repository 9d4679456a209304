-- Rows matched by rule 6: Young Patient with Advanced Cancer.
WITH {patients}
SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Young Patient with Advanced Cancer' AS AnomalyType FROM p WHERE Age < 30 AND CancerStage >= 3
