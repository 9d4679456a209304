-- Dense numbers over the audit trail in time order.
SELECT CAST(row_number() OVER (ORDER BY ActionDate, LogID) AS BIGINT) AS RowKey, LogID, ActionDate FROM audit_trail
