-- Open or unstatused incidents opened more than 30 days before 2026-07-01, oldest first.
SELECT DISTINCT n.incidentid, n.laboratoryid, r.entityname, n.investigationopendate, n.threatlevel,
       n.investigatedbyfacilitatorid, datediff('day', n.investigationopendate, DATE '2026-07-01') AS days_open
FROM incident n
JOIN laboratory l ON l.laboratoryid = n.laboratoryid
JOIN researchentity r ON r.entityid = l.managingentityid
WHERE coalesce(n.investigationstatus, 'open') = 'open'
  AND n.investigationopendate < DATE '2026-06-01'
ORDER BY n.investigationopendate, n.incidentid
