-- Stored-type violations per row and column.
WITH {patients},
chk AS (
  SELECT ID, 'Country' AS "Column", 'too_long' AS Reason FROM p WHERE length(Country) > 50
  UNION ALL SELECT ID, 'Gender' AS "Column", 'too_long' AS Reason FROM p WHERE length(Gender) > 10
  UNION ALL SELECT ID, 'TobaccoUse' AS "Column", 'too_long' AS Reason FROM p WHERE length(TobaccoUse) > 5
  UNION ALL SELECT ID, 'AlcoholConsumption' AS "Column", 'too_long' AS Reason FROM p WHERE length(AlcoholConsumption) > 5
  UNION ALL SELECT ID, 'HPVInfection' AS "Column", 'too_long' AS Reason FROM p WHERE length(HPVInfection) > 5
  UNION ALL SELECT ID, 'BetelQuidUse' AS "Column", 'too_long' AS Reason FROM p WHERE length(BetelQuidUse) > 5
  UNION ALL SELECT ID, 'ChronicSunExposure' AS "Column", 'too_long' AS Reason FROM p WHERE length(ChronicSunExposure) > 5
  UNION ALL SELECT ID, 'PoorOralHygiene' AS "Column", 'too_long' AS Reason FROM p WHERE length(PoorOralHygiene) > 5
  UNION ALL SELECT ID, 'Diet' AS "Column", 'too_long' AS Reason FROM p WHERE length(Diet) > 20
  UNION ALL SELECT ID, 'FamilyHistory' AS "Column", 'too_long' AS Reason FROM p WHERE length(FamilyHistory) > 5
  UNION ALL SELECT ID, 'ImmuneSystem' AS "Column", 'too_long' AS Reason FROM p WHERE length(ImmuneSystem) > 5
  UNION ALL SELECT ID, 'OralLesions' AS "Column", 'too_long' AS Reason FROM p WHERE length(OralLesions) > 5
  UNION ALL SELECT ID, 'UnexplainedBleeding' AS "Column", 'too_long' AS Reason FROM p WHERE length(UnexplainedBleeding) > 5
  UNION ALL SELECT ID, 'DifficultySwallowing' AS "Column", 'too_long' AS Reason FROM p WHERE length(DifficultySwallowing) > 5
  UNION ALL SELECT ID, 'WhiteRedPatches' AS "Column", 'too_long' AS Reason FROM p WHERE length(WhiteRedPatches) > 5
  UNION ALL SELECT ID, 'TumorSize' AS "Column", 'not_a_number' AS Reason FROM p WHERE (isnan(TumorSize) OR isinf(TumorSize))
  UNION ALL SELECT ID, 'TumorSize' AS "Column", 'overflow' AS Reason FROM p WHERE (NOT isnan(TumorSize) AND NOT isinf(TumorSize) AND abs(TumorSize) >= 999.995)
  UNION ALL SELECT ID, 'TreatmentType' AS "Column", 'too_long' AS Reason FROM p WHERE length(TreatmentType) > 50
  UNION ALL SELECT ID, 'SurvivalRate' AS "Column", 'not_a_number' AS Reason FROM p WHERE (isnan(SurvivalRate) OR isinf(SurvivalRate))
  UNION ALL SELECT ID, 'SurvivalRate' AS "Column", 'overflow' AS Reason FROM p WHERE (NOT isnan(SurvivalRate) AND NOT isinf(SurvivalRate) AND abs(SurvivalRate) >= 999.995)
  UNION ALL SELECT ID, 'CostUSD' AS "Column", 'not_a_number' AS Reason FROM p WHERE (isnan(CostUSD) OR isinf(CostUSD))
  UNION ALL SELECT ID, 'CostUSD' AS "Column", 'overflow' AS Reason FROM p WHERE (NOT isnan(CostUSD) AND NOT isinf(CostUSD) AND abs(CostUSD) >= 99999999.995)
  UNION ALL SELECT ID, 'EarlyDiagnosis' AS "Column", 'too_long' AS Reason FROM p WHERE length(EarlyDiagnosis) > 5
  UNION ALL SELECT ID, 'OralCancerDiagnosis' AS "Column", 'too_long' AS Reason FROM p WHERE length(OralCancerDiagnosis) > 5
)
SELECT ID, "Column", Reason FROM chk
