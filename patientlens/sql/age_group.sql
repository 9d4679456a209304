-- Age band of every intake row.
WITH {patients}
SELECT ID, Age, CASE WHEN Age < 30 THEN 'Under 30' WHEN Age >= 30 AND Age < 45 THEN '30-44' WHEN Age >= 45 AND Age < 60 THEN '45-59' ELSE '60+' END AS AgeGroup FROM p
