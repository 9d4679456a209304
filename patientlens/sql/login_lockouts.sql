-- Accounts locked by three failed sign-ins in a row.
WITH {lockouts}
SELECT * FROM locks
