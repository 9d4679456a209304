-- Rows matched by rule 2: Early Stage with Low Survival Rate.
WITH {patients}
SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Early Stage with Low Survival Rate' AS AnomalyType FROM p WHERE CancerStage IN (1, 2) AND SurvivalRate < 70
