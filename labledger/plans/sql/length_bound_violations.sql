-- Text values longer than the declared length, after removing trailing spaces.
SELECT 'administrator' AS table_name, 'adminfirstname' AS column_name, 40 AS max_length,
       count(*) FILTER (WHERE length(rtrim(adminfirstname)) > 40) AS violations, max(length(rtrim(adminfirstname))) AS longest FROM administrator
UNION ALL
SELECT 'administrator' AS table_name, 'adminlastname' AS column_name, 40 AS max_length,
       count(*) FILTER (WHERE length(rtrim(adminlastname)) > 40) AS violations, max(length(rtrim(adminlastname))) AS longest FROM administrator
UNION ALL
SELECT 'inspector' AS table_name, 'inspectorfirstname' AS column_name, 40 AS max_length,
       count(*) FILTER (WHERE length(rtrim(inspectorfirstname)) > 40) AS violations, max(length(rtrim(inspectorfirstname))) AS longest FROM inspector
UNION ALL
SELECT 'inspector' AS table_name, 'inspectorlastname' AS column_name, 40 AS max_length,
       count(*) FILTER (WHERE length(rtrim(inspectorlastname)) > 40) AS violations, max(length(rtrim(inspectorlastname))) AS longest FROM inspector
UNION ALL
SELECT 'facilitator' AS table_name, 'facilitatorfirstname' AS column_name, 40 AS max_length,
       count(*) FILTER (WHERE length(rtrim(facilitatorfirstname)) > 40) AS violations, max(length(rtrim(facilitatorfirstname))) AS longest FROM facilitator
UNION ALL
SELECT 'facilitator' AS table_name, 'facilitatorlastname' AS column_name, 40 AS max_length,
       count(*) FILTER (WHERE length(rtrim(facilitatorlastname)) > 40) AS violations, max(length(rtrim(facilitatorlastname))) AS longest FROM facilitator
UNION ALL
SELECT 'bioagent' AS table_name, 'agentname' AS column_name, 50 AS max_length,
       count(*) FILTER (WHERE length(rtrim(agentname)) > 50) AS violations, max(length(rtrim(agentname))) AS longest FROM bioagent
UNION ALL
SELECT 'bioagent' AS table_name, 'strainname' AS column_name, 100 AS max_length,
       count(*) FILTER (WHERE length(rtrim(strainname)) > 100) AS violations, max(length(rtrim(strainname))) AS longest FROM bioagent
UNION ALL
SELECT 'bioagent' AS table_name, 'category' AS column_name, 20 AS max_length,
       count(*) FILTER (WHERE length(rtrim(category)) > 20) AS violations, max(length(rtrim(category))) AS longest FROM bioagent
UNION ALL
SELECT 'researchentity' AS table_name, 'entityname' AS column_name, 50 AS max_length,
       count(*) FILTER (WHERE length(rtrim(entityname)) > 50) AS violations, max(length(rtrim(entityname))) AS longest FROM researchentity
UNION ALL
SELECT 'researchentity' AS table_name, 'contactfirstname' AS column_name, 40 AS max_length,
       count(*) FILTER (WHERE length(rtrim(contactfirstname)) > 40) AS violations, max(length(rtrim(contactfirstname))) AS longest FROM researchentity
UNION ALL
SELECT 'researchentity' AS table_name, 'contactlastname' AS column_name, 40 AS max_length,
       count(*) FILTER (WHERE length(rtrim(contactlastname)) > 40) AS violations, max(length(rtrim(contactlastname))) AS longest FROM researchentity
UNION ALL
SELECT 'researchentity' AS table_name, 'contactphonenumber' AS column_name, 20 AS max_length,
       count(*) FILTER (WHERE length(rtrim(contactphonenumber)) > 20) AS violations, max(length(rtrim(contactphonenumber))) AS longest FROM researchentity
UNION ALL
SELECT 'researchentity' AS table_name, 'contactemailaddress' AS column_name, 30 AS max_length,
       count(*) FILTER (WHERE length(rtrim(contactemailaddress)) > 30) AS violations, max(length(rtrim(contactemailaddress))) AS longest FROM researchentity
UNION ALL
SELECT 'experiment' AS table_name, 'experimentstatus' AS column_name, 20 AS max_length,
       count(*) FILTER (WHERE length(rtrim(experimentstatus)) > 20) AS violations, max(length(rtrim(experimentstatus))) AS longest FROM experiment
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'agentunitofmeasure' AS column_name, 5 AS max_length,
       count(*) FILTER (WHERE length(rtrim(agentunitofmeasure)) > 5) AS violations, max(length(rtrim(agentunitofmeasure))) AS longest FROM experiment_bioagent
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'inspectiontype' AS column_name, 30 AS max_length,
       count(*) FILTER (WHERE length(rtrim(inspectiontype)) > 30) AS violations, max(length(rtrim(inspectiontype))) AS longest FROM laboratoryinspection
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'inspectionoutcome' AS column_name, 20 AS max_length,
       count(*) FILTER (WHERE length(rtrim(inspectionoutcome)) > 20) AS violations, max(length(rtrim(inspectionoutcome))) AS longest FROM laboratoryinspection
UNION ALL
SELECT 'incident' AS table_name, 'incidenttype' AS column_name, 5 AS max_length,
       count(*) FILTER (WHERE length(rtrim(incidenttype)) > 5) AS violations, max(length(rtrim(incidenttype))) AS longest FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'investigationstatus' AS column_name, 10 AS max_length,
       count(*) FILTER (WHERE length(rtrim(investigationstatus)) > 10) AS violations, max(length(rtrim(investigationstatus))) AS longest FROM incident
