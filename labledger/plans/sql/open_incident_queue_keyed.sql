-- Open or unstatused incidents once per incident id.
SELECT DISTINCT n.incidentid, n.laboratoryid, r.entityname, n.incidentreporteddate,
       n.incidentoccurreddate, n.threatlevel, n.incidenttype, n.incidentsummary,
       n.investigationopendate, n.investigationcloseddate, n.investigatedbyfacilitatorid
FROM incident n
JOIN laboratory l ON l.laboratoryid = n.laboratoryid
JOIN researchentity r ON r.entityid = l.managingentityid
WHERE coalesce(n.investigationstatus, 'open') = 'open'
