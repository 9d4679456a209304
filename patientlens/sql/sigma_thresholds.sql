-- Mean, sample deviation and mean + 2 sigma of cost and burden.
WITH {patients}
SELECT 'CostUSD' AS Measure, CAST(count(CostUSD) AS BIGINT) AS "Values", avg(CostUSD) AS Mean,
       stddev_samp(CostUSD) AS StdDev, avg(CostUSD) + 2 * stddev_samp(CostUSD) AS Threshold FROM p
UNION ALL
SELECT 'EconomicBurden', CAST(count(EconomicBurden) AS BIGINT), avg(CAST(EconomicBurden AS DOUBLE)),
       stddev_samp(CAST(EconomicBurden AS DOUBLE)),
       avg(CAST(EconomicBurden AS DOUBLE)) + 2 * stddev_samp(CAST(EconomicBurden AS DOUBLE)) FROM p
