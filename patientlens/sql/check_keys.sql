-- NULL and repeated patient ids, and orphan audit keys.
WITH {patients},
ids AS (SELECT ID, count(*) AS n FROM p GROUP BY ID)
SELECT 'null_key' AS "Constraint", CAST(NULL AS BIGINT) AS Key, CAST(n AS BIGINT) AS Rows FROM ids WHERE ID IS NULL
UNION ALL
SELECT 'duplicate_key', ID, CAST(n AS BIGINT) FROM ids WHERE ID IS NOT NULL AND n > 1
UNION ALL
SELECT 'orphan_key', PatientKey, CAST(count(DISTINCT LogID) AS BIGINT) FROM audit_trail
WHERE PatientKey IS NOT NULL AND PatientKey NOT IN (SELECT ID FROM ids WHERE ID IS NOT NULL)
GROUP BY PatientKey
