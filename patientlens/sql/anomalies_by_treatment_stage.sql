-- Result rows per treatment, stage and anomaly type.
WITH {patients},
{thresholds},
{results}
SELECT TreatmentType, CancerStage, AnomalyType, count(*) AS Count FROM res GROUP BY ALL
