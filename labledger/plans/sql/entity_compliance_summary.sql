-- Per research entity: laboratories, laboratories due for inspection, open incidents, initiated experiments.
WITH passed AS (
  SELECT DISTINCT laboratoryid FROM laboratoryinspection
  WHERE inspectionoutcome = 'successful' AND inspectiontype IN ('routine', 'ad-hoc')
    AND scheduleddate >= DATE '2025-07-02'
)
SELECT r.entityid, r.entityname,
  (SELECT count(*) FROM laboratory l WHERE l.managingentityid = r.entityid) AS laboratories,
  (SELECT count(*) FROM laboratory l WHERE l.managingentityid = r.entityid
     AND l.laboratoryid NOT IN (SELECT laboratoryid FROM passed)) AS labs_due_inspection,
  (SELECT count(DISTINCT n.incidentid) FROM incident n JOIN laboratory l ON l.laboratoryid = n.laboratoryid
     WHERE l.managingentityid = r.entityid AND coalesce(n.investigationstatus, 'open') = 'open') AS open_incidents,
  (SELECT count(*) FROM experiment e WHERE e.entityid = r.entityid
     AND e.experimentstatus = 'initiated') AS experiments_awaiting_approval
FROM researchentity r
