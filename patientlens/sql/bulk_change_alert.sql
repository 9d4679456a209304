-- Groups with more than ten changes on one day.
SELECT ActionBy, TableName, ActionType, CAST(ActionDate AS DATE) AS ChangeDate, CAST(count(DISTINCT LogID) AS BIGINT) AS ChangeCount
FROM audit_trail GROUP BY ALL HAVING count(DISTINCT LogID) > 10
ORDER BY ChangeDate DESC, ActionBy, TableName, ActionType
