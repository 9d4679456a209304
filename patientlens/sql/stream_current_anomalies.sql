-- Fixed rules on each patient's newest record.
WITH {records},
newest AS (SELECT * FROM rec QUALIFY row_number() OVER (PARTITION BY ID ORDER BY LoadedAt DESC) = 1)
SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden,
       OralCancerDiagnosis, EarlyDiagnosis, unnest(list_filter([
      CASE WHEN OralCancerDiagnosis = 'Yes' AND TreatmentType = 'No Treatment' THEN 'Cancer Diagnosed but No Treatment' END,
      CASE WHEN CancerStage IN (1, 2) AND SurvivalRate < 70 THEN 'Early Stage with Low Survival Rate' END,
      CASE WHEN TreatmentType = 'No Treatment' AND CostUSD > 50000 THEN 'No Treatment but High Cost' END,
      CASE WHEN CancerStage = 4 AND SurvivalRate > 25 THEN 'Stage 4 with High Survival Rate' END,
      CASE WHEN Age < 30 AND CancerStage >= 3 THEN 'Young Patient with Advanced Cancer' END],
      lambda x: x IS NOT NULL)) AS AnomalyType
FROM newest
