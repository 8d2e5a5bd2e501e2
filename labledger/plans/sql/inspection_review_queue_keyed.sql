-- Distinct completed, unreviewed inspections with their key.
SELECT DISTINCT i.laboratoryid, i.inspectorid, i.scheduleddate, i.inspectiontype,
       i.inspectionoutcome, i.inspectionnotes, l.safetylevel, r.entityname
FROM laboratoryinspection i
JOIN laboratory l ON l.laboratoryid = i.laboratoryid
JOIN researchentity r ON r.entityid = l.managingentityid
WHERE i.inspectionoutcome IS NOT NULL AND i.reviewedbyfacilitatorid IS NULL
