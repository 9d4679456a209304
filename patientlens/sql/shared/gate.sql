gate AS (
  SELECT d.*, list_sort(list_distinct(list_filter([
      CASE WHEN d.ID IS NULL THEN 'null_key' END,
      CASE WHEN ver.Versions > 1 THEN 'conflicting_key' END,
      CASE WHEN length(Country) > 50 THEN 'too_long' END, CASE WHEN length(Gender) > 10 THEN 'too_long' END, CASE WHEN length(TobaccoUse) > 5 THEN 'too_long' END, CASE WHEN length(AlcoholConsumption) > 5 THEN 'too_long' END, CASE WHEN length(HPVInfection) > 5 THEN 'too_long' END, CASE WHEN length(BetelQuidUse) > 5 THEN 'too_long' END, CASE WHEN length(ChronicSunExposure) > 5 THEN 'too_long' END, CASE WHEN length(PoorOralHygiene) > 5 THEN 'too_long' END, CASE WHEN length(Diet) > 20 THEN 'too_long' END, CASE WHEN length(FamilyHistory) > 5 THEN 'too_long' END, CASE WHEN length(ImmuneSystem) > 5 THEN 'too_long' END, CASE WHEN length(OralLesions) > 5 THEN 'too_long' END, CASE WHEN length(UnexplainedBleeding) > 5 THEN 'too_long' END, CASE WHEN length(DifficultySwallowing) > 5 THEN 'too_long' END, CASE WHEN length(WhiteRedPatches) > 5 THEN 'too_long' END, CASE WHEN (isnan(TumorSize) OR isinf(TumorSize)) THEN 'not_a_number' END, CASE WHEN (NOT isnan(TumorSize) AND NOT isinf(TumorSize) AND abs(TumorSize) >= 999.995) THEN 'overflow' END, CASE WHEN length(TreatmentType) > 50 THEN 'too_long' END, CASE WHEN (isnan(SurvivalRate) OR isinf(SurvivalRate)) THEN 'not_a_number' END, CASE WHEN (NOT isnan(SurvivalRate) AND NOT isinf(SurvivalRate) AND abs(SurvivalRate) >= 999.995) THEN 'overflow' END, CASE WHEN (isnan(CostUSD) OR isinf(CostUSD)) THEN 'not_a_number' END, CASE WHEN (NOT isnan(CostUSD) AND NOT isinf(CostUSD) AND abs(CostUSD) >= 99999999.995) THEN 'overflow' END, CASE WHEN length(EarlyDiagnosis) > 5 THEN 'too_long' END, CASE WHEN length(OralCancerDiagnosis) > 5 THEN 'too_long' END], lambda x: x IS NOT NULL))) AS Reasons
  FROM d LEFT JOIN ver ON d.ID = ver.ID
)
