-- Every day of every laboratory, with the runs of days that no passing inspection covers.
WITH days AS (
  SELECT laboratoryid, d::DATE AS day
  FROM laboratory, generate_series(DATE '2017-01-01', DATE '2026-06-30', INTERVAL 1 DAY) s(d)
  WHERE managedsincedate IS NULL OR d >= managedsincedate
), passing AS (
  SELECT DISTINCT laboratoryid, scheduleddate FROM laboratoryinspection
  WHERE inspectionoutcome = 'successful' AND inspectiontype IN ('routine', 'ad-hoc')
), latest AS (
  SELECT d.laboratoryid, d.day, p.scheduleddate
  FROM days d ASOF LEFT JOIN passing p ON p.laboratoryid = d.laboratoryid AND p.scheduleddate <= d.day
), uncovered AS (
  SELECT laboratoryid, day, day - row_number() OVER (PARTITION BY laboratoryid ORDER BY day)::INTEGER AS run
  FROM latest WHERE scheduleddate IS NULL OR scheduleddate <= day - INTERVAL 1 YEAR
), lapses AS (
  SELECT laboratoryid, min(day) AS lapse_start, max(day) AS lapse_end, count(*) AS days
  FROM uncovered GROUP BY laboratoryid, run
)
SELECT *, (SELECT count(DISTINCT incidentid) FROM incident i
           WHERE i.laboratoryid = l.laboratoryid AND i.incidentreporteddate BETWEEN lapse_start AND lapse_end)
FROM lapses l
