-- Latest successful routine or ad-hoc inspection per laboratory.
SELECT laboratoryid, max(scheduleddate) AS last_passed
FROM laboratoryinspection
WHERE inspectionoutcome = 'successful' AND inspectiontype IN ('routine', 'ad-hoc')
GROUP BY laboratoryid
