-- What each delivery brought.
WITH {records},
{history},
p AS (SELECT * FROM loads),
bad AS (SELECT LoadID FROM p WHERE ID IS NULL OR len(list_filter([{misfits}], lambda x: x)) > 0),
seen AS (SELECT DISTINCT LoadedAt, ID FROM loads WHERE ID IS NOT NULL),
firsts AS (SELECT PatientID, min(ValidFrom) AS FirstAt FROM history GROUP BY PatientID),
patients AS (
  SELECT LoadedAt, count(*) FILTER (FirstAt = LoadedAt) AS NewPatients, count(*) FILTER (FirstAt < LoadedAt AND ValidFrom IS NOT NULL) AS ChangedPatients,
         count(*) FILTER (ValidFrom IS NULL) AS UnchangedPatients
  FROM seen JOIN firsts f ON f.PatientID = ID LEFT JOIN history h ON h.PatientID = ID AND ValidFrom = LoadedAt GROUP BY LoadedAt
)
SELECT LoadedAt, count(*) AS Records, count(*) FILTER (LoadID IN (FROM bad)) AS Unusable,
       coalesce(any_value(NewPatients), 0) AS NewPatients, coalesce(any_value(ChangedPatients), 0) AS ChangedPatients,
       coalesce(any_value(UnchangedPatients), 0) AS UnchangedPatients
FROM loads LEFT JOIN patients USING (LoadedAt) GROUP BY LoadedAt
