-- Rows that match rules 1, 3 and 7 only when case and white space are ignored.
WITH {patients},
{thresholds},
m AS (
  SELECT * RENAME (ID AS PatientID),
         regexp_full_match(TreatmentType, '[ \t\n\r]*[Nn][Oo][ \t\n\r]+[Tt][Rr][Ee][Aa][Tt][Mm][Ee][Nn][Tt][ \t\n\r]*') AS untreated,
         regexp_full_match(OralCancerDiagnosis, '[ \t\n\r]*[Yy][Ee][Ss][ \t\n\r]*') AS diagnosed
  FROM p
)
SELECT PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Cancer Diagnosed but No Treatment' AS AnomalyType FROM m
WHERE untreated AND diagnosed AND NOT (TreatmentType = 'No Treatment' AND OralCancerDiagnosis = 'Yes')
UNION ALL SELECT PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'No Treatment but High Cost' FROM m
WHERE untreated AND TreatmentType <> 'No Treatment' AND CostUSD > 50000
UNION ALL SELECT PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'High Economic Burden with No Treatment' FROM m
WHERE untreated AND TreatmentType <> 'No Treatment' AND EconomicBurden > (SELECT bt FROM thr)
