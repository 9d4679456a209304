ver AS (SELECT ID, count(*) AS Versions FROM d WHERE ID IS NOT NULL GROUP BY ID)
