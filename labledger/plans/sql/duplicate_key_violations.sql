-- Rows repeating each key, and the number of repeated key values.
SELECT 'administrator' AS table_name, 'administratorid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT administratorid, count(*) AS n FROM administrator WHERE administratorid IS NOT NULL GROUP BY administratorid)
UNION ALL
SELECT 'facilitator' AS table_name, 'facilitatorid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT facilitatorid, count(*) AS n FROM facilitator WHERE facilitatorid IS NOT NULL GROUP BY facilitatorid)
UNION ALL
SELECT 'inspector' AS table_name, 'inspectorid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT inspectorid, count(*) AS n FROM inspector WHERE inspectorid IS NOT NULL GROUP BY inspectorid)
UNION ALL
SELECT 'bioagent' AS table_name, 'agentid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT agentid, count(*) AS n FROM bioagent WHERE agentid IS NOT NULL GROUP BY agentid)
UNION ALL
SELECT 'researchentity' AS table_name, 'entityid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT entityid, count(*) AS n FROM researchentity WHERE entityid IS NOT NULL GROUP BY entityid)
UNION ALL
SELECT 'laboratory' AS table_name, 'laboratoryid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT laboratoryid, count(*) AS n FROM laboratory WHERE laboratoryid IS NOT NULL GROUP BY laboratoryid)
UNION ALL
SELECT 'laboratory_with_array' AS table_name, 'laboratoryid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT laboratoryid, count(*) AS n FROM laboratory_with_array WHERE laboratoryid IS NOT NULL GROUP BY laboratoryid)
UNION ALL
SELECT 'experiment' AS table_name, 'experimentid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT experimentid, count(*) AS n FROM experiment WHERE experimentid IS NOT NULL GROUP BY experimentid)
UNION ALL
SELECT 'incident' AS table_name, 'incidentid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT incidentid, count(*) AS n FROM incident WHERE incidentid IS NOT NULL GROUP BY incidentid)
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'experimentid,agentid' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT experimentid, agentid, count(*) AS n FROM experiment_bioagent WHERE experimentid IS NOT NULL AND agentid IS NOT NULL GROUP BY experimentid, agentid)
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'laboratoryid,inspectorid,scheduleddate' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT laboratoryid, inspectorid, scheduleddate, count(*) AS n FROM laboratoryinspection WHERE laboratoryid IS NOT NULL AND inspectorid IS NOT NULL AND scheduleddate IS NOT NULL GROUP BY laboratoryid, inspectorid, scheduleddate)
UNION ALL
SELECT 'bioagent' AS table_name, 'agentname' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT agentname, count(*) AS n FROM bioagent WHERE agentname IS NOT NULL GROUP BY agentname)
UNION ALL
SELECT 'researchentity' AS table_name, 'entityname' AS key_columns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT entityname, count(*) AS n FROM researchentity WHERE entityname IS NOT NULL GROUP BY entityname)
