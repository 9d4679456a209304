-- Final lockouts of the streaming detector.
WITH {lockouts}
SELECT * FROM locks
