-- Every laboratory with a known owner, its latest passing date and passed/due status.
WITH last_pass AS (
  SELECT laboratoryid, max(scheduleddate) AS last_passed
  FROM laboratoryinspection
  WHERE inspectionoutcome = 'successful' AND inspectiontype IN ('routine', 'ad-hoc')
  GROUP BY laboratoryid
)
SELECT l.laboratoryid, l.managingentityid, r.entityname, p.last_passed,
       CASE WHEN p.last_passed >= DATE '2025-07-02' THEN 'passed' ELSE 'due' END AS status
FROM laboratory l
JOIN researchentity r ON r.entityid = l.managingentityid
LEFT JOIN last_pass p ON p.laboratoryid = l.laboratoryid
