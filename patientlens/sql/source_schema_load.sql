-- Rows written per normalised table and the quarantine.
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT t.TableName, CAST(CASE WHEN t.TableName = 'Quarantine' THEN (SELECT count(*) FROM gate WHERE len(Reasons) > 0)
                              ELSE (SELECT count(*) FROM acc) END AS BIGINT) AS Rows
FROM (VALUES ('Patient'), ('RiskFactors'), ('Symptoms'), ('Tumor'), ('Treatment'), ('Outcome'), ('Quarantine')) t(TableName)
