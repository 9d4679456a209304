-- Ids found in more than one intake row.
WITH {patients}
SELECT ID, CAST(count(*) AS BIGINT) AS DuplicateCount FROM p WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) > 1 ORDER BY DuplicateCount DESC, ID
