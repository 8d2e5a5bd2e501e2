-- Per inspector: inspections, completed, passing (successful routine/ad-hoc) and the latest date.
SELECT p.inspectorid, p.inspectorfirstname || ' ' || p.inspectorlastname AS name,
       count(i.inspectorid) AS inspections,
       count(i.inspectionoutcome) AS completed,
       count(*) FILTER (WHERE i.inspectionoutcome = 'successful' AND i.inspectiontype IN ('routine', 'ad-hoc')) AS passing,
       max(i.scheduleddate) AS latest_scheduled
FROM inspector p LEFT JOIN (SELECT DISTINCT * FROM laboratoryinspection) i ON i.inspectorid = p.inspectorid
GROUP BY p.inspectorid, p.inspectorfirstname, p.inspectorlastname
