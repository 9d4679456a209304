-- Rows far above a least-squares cost fit.
WITH {patients},
t AS (SELECT ID, CostUSD AS y, TumorSize AS x1, CAST(EconomicBurden AS DOUBLE) AS x2 FROM p WHERE CostUSD IS NOT NULL AND TumorSize IS NOT NULL AND EconomicBurden IS NOT NULL AND NOT isnan(CostUSD) AND NOT isinf(CostUSD) AND NOT isnan(TumorSize) AND NOT isinf(TumorSize)),
m AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS v11, var_pop(x2) AS v22,
              covar_pop(x1, x2) AS v12, covar_pop(x1, y) AS v1y, covar_pop(x2, y) AS v2y FROM t),
co AS (SELECT *, (v1y * v22 - v2y * v12) / (v11 * v22 - v12 * v12) AS b, (v2y * v11 - v1y * v12) / (v11 * v22 - v12 * v12) AS c
          FROM m WHERE n >= 4 AND v11 * v22 > 0 AND v11 * v22 - v12 * v12 > 1e-12 * v11 * v22),
sc AS (SELECT t.ID, t.y AS CostUSD, (co.my - co.b * co.m1 - co.c * co.m2) + co.b * t.x1 + co.c * t.x2 AS Predicted FROM t, co),
rs AS (SELECT *, CostUSD - Predicted AS Residual FROM sc)
SELECT ID, CostUSD, Predicted, Residual FROM rs WHERE Residual > 2 * (SELECT stddev_samp(Residual) FROM rs)
