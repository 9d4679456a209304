-- Rows of each role's view for every choice of filters; NULL means all.
WITH {patients},
{thresholds},
{results},
views AS (
  SELECT 'admin' AS Role, * FROM (SELECT DISTINCT * EXCLUDE (EarlyDiagnosis) FROM res)
  UNION ALL BY NAME SELECT 'analyst' AS Role, * FROM (SELECT DISTINCT PatientID, Country, Age, CancerStage, TumorSize, SurvivalRate, TreatmentType, AnomalyType FROM res)
  UNION ALL BY NAME SELECT 'viewer' AS Role, * FROM (SELECT DISTINCT PatientID, Country, Age, CancerStage, TreatmentType, AnomalyType FROM res)
),
uses AS (SELECT a.x AS c, b.x AS t, d.x AS s FROM (VALUES (true), (false)) a(x), (VALUES (true), (false)) b(x), (VALUES (true), (false)) d(x))
SELECT Role, CASE WHEN c THEN Country END AS Country, CASE WHEN t THEN AnomalyType END AS AnomalyType,
       CASE WHEN s THEN CancerStage END AS CancerStage, count(*) AS Records
FROM views, uses
WHERE (NOT c OR Country IS NOT NULL) AND (NOT t OR AnomalyType IS NOT NULL) AND (NOT s OR CancerStage IS NOT NULL)
GROUP BY c, t, s, 1, 2, 3, 4
