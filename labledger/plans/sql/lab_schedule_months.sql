-- One row per extended laboratory and distinct non-null scheduled month.
SELECT DISTINCT laboratoryid, m AS month
FROM (SELECT laboratoryid, unnest(inspectionschedule) AS m FROM laboratory_with_array)
WHERE m IS NOT NULL
