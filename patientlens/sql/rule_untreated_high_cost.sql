-- Rows matched by rule 3: No Treatment but High Cost.
WITH {patients}
SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'No Treatment but High Cost' AS AnomalyType FROM p WHERE TreatmentType = 'No Treatment' AND CostUSD > 50000
