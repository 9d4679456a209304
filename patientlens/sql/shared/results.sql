res AS (
  SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Cancer Diagnosed but No Treatment' AS AnomalyType FROM p WHERE OralCancerDiagnosis = 'Yes' AND TreatmentType = 'No Treatment'
  UNION ALL SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Early Stage with Low Survival Rate' AS AnomalyType FROM p WHERE CancerStage IN (1, 2) AND SurvivalRate < 70
  UNION ALL SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'No Treatment but High Cost' AS AnomalyType FROM p WHERE TreatmentType = 'No Treatment' AND CostUSD > 50000
  UNION ALL SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Stage 4 with High Survival Rate' AS AnomalyType FROM p WHERE CancerStage = 4 AND SurvivalRate > 25
  UNION ALL SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Statistical Cost Outlier' AS AnomalyType FROM p WHERE CostUSD > (SELECT ct FROM thr)
  UNION ALL SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Young Patient with Advanced Cancer' AS AnomalyType FROM p WHERE Age < 30 AND CancerStage >= 3
  UNION ALL SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'High Economic Burden with No Treatment' AS AnomalyType FROM p WHERE TreatmentType = 'No Treatment' AND EconomicBurden > (SELECT bt FROM thr)
)
