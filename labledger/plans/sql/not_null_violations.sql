-- Rows with a null in each required column.
SELECT 'administrator' AS table_name, 'administratorid' AS column_name, count(*) FILTER (WHERE administratorid IS NULL) AS violations FROM administrator
UNION ALL
SELECT 'administrator' AS table_name, 'adminfirstname' AS column_name, count(*) FILTER (WHERE adminfirstname IS NULL) AS violations FROM administrator
UNION ALL
SELECT 'administrator' AS table_name, 'adminlastname' AS column_name, count(*) FILTER (WHERE adminlastname IS NULL) AS violations FROM administrator
UNION ALL
SELECT 'facilitator' AS table_name, 'facilitatorid' AS column_name, count(*) FILTER (WHERE facilitatorid IS NULL) AS violations FROM facilitator
UNION ALL
SELECT 'facilitator' AS table_name, 'facilitatorfirstname' AS column_name, count(*) FILTER (WHERE facilitatorfirstname IS NULL) AS violations FROM facilitator
UNION ALL
SELECT 'facilitator' AS table_name, 'facilitatorlastname' AS column_name, count(*) FILTER (WHERE facilitatorlastname IS NULL) AS violations FROM facilitator
UNION ALL
SELECT 'inspector' AS table_name, 'inspectorid' AS column_name, count(*) FILTER (WHERE inspectorid IS NULL) AS violations FROM inspector
UNION ALL
SELECT 'inspector' AS table_name, 'inspectorfirstname' AS column_name, count(*) FILTER (WHERE inspectorfirstname IS NULL) AS violations FROM inspector
UNION ALL
SELECT 'inspector' AS table_name, 'inspectorlastname' AS column_name, count(*) FILTER (WHERE inspectorlastname IS NULL) AS violations FROM inspector
UNION ALL
SELECT 'bioagent' AS table_name, 'agentid' AS column_name, count(*) FILTER (WHERE agentid IS NULL) AS violations FROM bioagent
UNION ALL
SELECT 'bioagent' AS table_name, 'agentname' AS column_name, count(*) FILTER (WHERE agentname IS NULL) AS violations FROM bioagent
UNION ALL
SELECT 'bioagent' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS violations FROM bioagent
UNION ALL
SELECT 'researchentity' AS table_name, 'entityid' AS column_name, count(*) FILTER (WHERE entityid IS NULL) AS violations FROM researchentity
UNION ALL
SELECT 'researchentity' AS table_name, 'entityname' AS column_name, count(*) FILTER (WHERE entityname IS NULL) AS violations FROM researchentity
UNION ALL
SELECT 'researchentity' AS table_name, 'approvedbyadministratorid' AS column_name, count(*) FILTER (WHERE approvedbyadministratorid IS NULL) AS violations FROM researchentity
UNION ALL
SELECT 'researchentity' AS table_name, 'approvedbydate' AS column_name, count(*) FILTER (WHERE approvedbydate IS NULL) AS violations FROM researchentity
UNION ALL
SELECT 'laboratory' AS table_name, 'laboratoryid' AS column_name, count(*) FILTER (WHERE laboratoryid IS NULL) AS violations FROM laboratory
UNION ALL
SELECT 'laboratory' AS table_name, 'safetylevel' AS column_name, count(*) FILTER (WHERE safetylevel IS NULL) AS violations FROM laboratory
UNION ALL
SELECT 'laboratory' AS table_name, 'managingentityid' AS column_name, count(*) FILTER (WHERE managingentityid IS NULL) AS violations FROM laboratory
UNION ALL
SELECT 'laboratory' AS table_name, 'managedsincedate' AS column_name, count(*) FILTER (WHERE managedsincedate IS NULL) AS violations FROM laboratory
UNION ALL
SELECT 'laboratory_with_array' AS table_name, 'laboratoryid' AS column_name, count(*) FILTER (WHERE laboratoryid IS NULL) AS violations FROM laboratory_with_array
UNION ALL
SELECT 'laboratory_with_array' AS table_name, 'safetylevel' AS column_name, count(*) FILTER (WHERE safetylevel IS NULL) AS violations FROM laboratory_with_array
UNION ALL
SELECT 'laboratory_with_array' AS table_name, 'managingentityid' AS column_name, count(*) FILTER (WHERE managingentityid IS NULL) AS violations FROM laboratory_with_array
UNION ALL
SELECT 'laboratory_with_array' AS table_name, 'managedsincedate' AS column_name, count(*) FILTER (WHERE managedsincedate IS NULL) AS violations FROM laboratory_with_array
UNION ALL
SELECT 'experiment' AS table_name, 'experimentid' AS column_name, count(*) FILTER (WHERE experimentid IS NULL) AS violations FROM experiment
UNION ALL
SELECT 'experiment' AS table_name, 'entityid' AS column_name, count(*) FILTER (WHERE entityid IS NULL) AS violations FROM experiment
UNION ALL
SELECT 'experiment' AS table_name, 'experimentstatus' AS column_name, count(*) FILTER (WHERE experimentstatus IS NULL) AS violations FROM experiment
UNION ALL
SELECT 'experiment' AS table_name, 'experimentstartdate' AS column_name, count(*) FILTER (WHERE experimentstartdate IS NULL) AS violations FROM experiment
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'experimentid' AS column_name, count(*) FILTER (WHERE experimentid IS NULL) AS violations FROM experiment_bioagent
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'agentid' AS column_name, count(*) FILTER (WHERE agentid IS NULL) AS violations FROM experiment_bioagent
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'agentquantity' AS column_name, count(*) FILTER (WHERE agentquantity IS NULL) AS violations FROM experiment_bioagent
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'agentunitofmeasure' AS column_name, count(*) FILTER (WHERE agentunitofmeasure IS NULL) AS violations FROM experiment_bioagent
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'laboratoryid' AS column_name, count(*) FILTER (WHERE laboratoryid IS NULL) AS violations FROM laboratoryinspection
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'inspectorid' AS column_name, count(*) FILTER (WHERE inspectorid IS NULL) AS violations FROM laboratoryinspection
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'scheduleddate' AS column_name, count(*) FILTER (WHERE scheduleddate IS NULL) AS violations FROM laboratoryinspection
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'inspectiontype' AS column_name, count(*) FILTER (WHERE inspectiontype IS NULL) AS violations FROM laboratoryinspection
UNION ALL
SELECT 'incident' AS table_name, 'incidentid' AS column_name, count(*) FILTER (WHERE incidentid IS NULL) AS violations FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'laboratoryid' AS column_name, count(*) FILTER (WHERE laboratoryid IS NULL) AS violations FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'incidentreporteddate' AS column_name, count(*) FILTER (WHERE incidentreporteddate IS NULL) AS violations FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'incidentoccurreddate' AS column_name, count(*) FILTER (WHERE incidentoccurreddate IS NULL) AS violations FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'threatlevel' AS column_name, count(*) FILTER (WHERE threatlevel IS NULL) AS violations FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'incidenttype' AS column_name, count(*) FILTER (WHERE incidenttype IS NULL) AS violations FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'incidentsummary' AS column_name, count(*) FILTER (WHERE incidentsummary IS NULL) AS violations FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'investigationstatus' AS column_name, count(*) FILTER (WHERE investigationstatus IS NULL) AS violations FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'investigationopendate' AS column_name, count(*) FILTER (WHERE investigationopendate IS NULL) AS violations FROM incident
