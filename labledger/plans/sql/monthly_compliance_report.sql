WITH months AS (
  SELECT last_day(m::DATE) AS month_end
  FROM generate_series(DATE '2017-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) s(m)
), passing AS (
  SELECT DISTINCT laboratoryid, scheduleddate FROM laboratoryinspection
  WHERE inspectionoutcome = 'successful' AND inspectiontype IN ('routine', 'ad-hoc')
), labs AS (
  SELECT month_end, laboratoryid,
         EXISTS (SELECT 1 FROM passing p
                 WHERE p.laboratoryid = l.laboratoryid AND p.scheduleddate <= month_end
                   AND p.scheduleddate > month_end - INTERVAL 1 YEAR) AS passed
  FROM months, laboratory l
  WHERE managedsincedate IS NULL OR managedsincedate <= month_end
), cases AS (
  SELECT DISTINCT incidentid, incidentreporteddate, investigationopendate, investigationcloseddate FROM incident
)
SELECT month_end,
       (SELECT count(*) FROM labs l WHERE l.month_end = m.month_end),
       (SELECT count(*) FROM labs l WHERE l.month_end = m.month_end AND passed),
       (SELECT count(*) FROM labs l WHERE l.month_end = m.month_end AND NOT passed),
       (SELECT count(*) FROM cases WHERE last_day(incidentreporteddate) = m.month_end),
       (SELECT count(*) FROM cases WHERE investigationopendate <= m.month_end
          AND (investigationcloseddate IS NULL OR investigationcloseddate > m.month_end))
FROM months m
