thr AS (
  SELECT avg(CostUSD) + 2 * stddev_samp(CostUSD) AS ct,
         avg(CAST(EconomicBurden AS DOUBLE)) + 2 * stddev_samp(CAST(EconomicBurden AS DOUBLE)) AS bt
  FROM p
)
