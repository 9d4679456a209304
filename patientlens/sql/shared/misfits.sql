length(Country) > 50,
      length(Gender) > 10,
      length(TobaccoUse) > 5,
      length(AlcoholConsumption) > 5,
      length(HPVInfection) > 5,
      length(BetelQuidUse) > 5,
      length(ChronicSunExposure) > 5,
      length(PoorOralHygiene) > 5,
      length(FamilyHistory) > 5,
      length(ImmuneSystem) > 5,
      length(Diet) > 20,
      length(OralLesions) > 5,
      length(UnexplainedBleeding) > 5,
      length(DifficultySwallowing) > 5,
      length(WhiteRedPatches) > 5,
      length(TreatmentType) > 50,
      length(EarlyDiagnosis) > 5,
      length(OralCancerDiagnosis) > 5,
      isnan(TumorSize) OR isinf(TumorSize) OR abs(TumorSize) >= 999.995,
      isnan(SurvivalRate) OR isinf(SurvivalRate) OR abs(SurvivalRate) >= 999.995,
      isnan(CostUSD) OR isinf(CostUSD) OR abs(CostUSD) >= 99999999.995
