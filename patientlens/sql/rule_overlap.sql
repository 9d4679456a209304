-- Input rows matched by each pair of rules together.
WITH {patients},
{thresholds},
r AS (SELECT row_number() OVER () AS rid, * FROM p),
m AS (
  SELECT rid, 'Cancer Diagnosed but No Treatment' AS t FROM r WHERE OralCancerDiagnosis = 'Yes' AND TreatmentType = 'No Treatment'
  UNION ALL SELECT rid, 'Early Stage with Low Survival Rate' AS t FROM r WHERE CancerStage IN (1, 2) AND SurvivalRate < 70
  UNION ALL SELECT rid, 'No Treatment but High Cost' AS t FROM r WHERE TreatmentType = 'No Treatment' AND CostUSD > 50000
  UNION ALL SELECT rid, 'Stage 4 with High Survival Rate' AS t FROM r WHERE CancerStage = 4 AND SurvivalRate > 25
  UNION ALL SELECT rid, 'Statistical Cost Outlier' AS t FROM r WHERE CostUSD > (SELECT ct FROM thr)
  UNION ALL SELECT rid, 'Young Patient with Advanced Cancer' AS t FROM r WHERE Age < 30 AND CancerStage >= 3
  UNION ALL SELECT rid, 'High Economic Burden with No Treatment' AS t FROM r WHERE TreatmentType = 'No Treatment' AND EconomicBurden > (SELECT bt FROM thr)
)
SELECT a.t AS RuleA, b.t AS RuleB, CAST(count(*) AS BIGINT) AS Rows
FROM m a JOIN m b ON a.rid = b.rid AND a.t < b.t
GROUP BY ALL ORDER BY Rows DESC, RuleA, RuleB
