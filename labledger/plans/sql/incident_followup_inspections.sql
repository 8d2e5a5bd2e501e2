WITH cases AS (
  SELECT DISTINCT incidentid, laboratoryid, incidentreporteddate, threatlevel FROM incident
), dated AS (
  SELECT c.*, (SELECT min(scheduleddate) FROM laboratoryinspection i
               WHERE i.laboratoryid = c.laboratoryid AND i.inspectiontype = 'incident-based'
                 AND i.scheduleddate >= c.incidentreporteddate) AS followup_date
  FROM cases c
)
SELECT *, followup_date - incidentreporteddate,
       coalesce((SELECT list(DISTINCT inspectionoutcome ORDER BY inspectionoutcome) FROM laboratoryinspection i
                 WHERE i.laboratoryid = d.laboratoryid AND i.inspectiontype = 'incident-based'
                   AND i.scheduleddate = d.followup_date AND inspectionoutcome IS NOT NULL), [])
FROM dated d
