-- Per facilitator: open incidents assigned and inspections reviewed, with the latest reviewed date.
SELECT f.facilitatorid, f.facilitatorfirstname || ' ' || f.facilitatorlastname AS name,
  (SELECT count(DISTINCT n.incidentid) FROM incident n
     WHERE n.investigatedbyfacilitatorid = f.facilitatorid
       AND coalesce(n.investigationstatus, 'open') = 'open') AS open_incidents,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM laboratoryinspection) i WHERE i.reviewedbyfacilitatorid = f.facilitatorid) AS inspections_reviewed,
  (SELECT max(i.scheduleddate) FROM (SELECT DISTINCT * FROM laboratoryinspection) i WHERE i.reviewedbyfacilitatorid = f.facilitatorid) AS latest_reviewed_date
FROM facilitator f
