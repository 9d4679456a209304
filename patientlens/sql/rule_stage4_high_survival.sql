-- Rows matched by rule 4: Stage 4 with High Survival Rate.
WITH {patients}
SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Stage 4 with High Survival Rate' AS AnomalyType FROM p WHERE CancerStage = 4 AND SurvivalRate > 25
