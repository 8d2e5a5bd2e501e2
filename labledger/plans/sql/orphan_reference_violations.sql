-- References with no parent row, for each foreign key.
SELECT 'researchentity' AS table_name, 'approvedbyadministratorid' AS column_name, count(*) FILTER (WHERE approvedbyadministratorid IS NOT NULL AND approvedbyadministratorid NOT IN (SELECT administratorid FROM administrator WHERE administratorid IS NOT NULL)) AS violations,
       count(DISTINCT approvedbyadministratorid) FILTER (WHERE approvedbyadministratorid IS NOT NULL AND approvedbyadministratorid NOT IN (SELECT administratorid FROM administrator WHERE administratorid IS NOT NULL)) AS missing_ids FROM researchentity
UNION ALL
SELECT 'experiment' AS table_name, 'entityid' AS column_name, count(*) FILTER (WHERE entityid IS NOT NULL AND entityid NOT IN (SELECT entityid FROM researchentity WHERE entityid IS NOT NULL)) AS violations,
       count(DISTINCT entityid) FILTER (WHERE entityid IS NOT NULL AND entityid NOT IN (SELECT entityid FROM researchentity WHERE entityid IS NOT NULL)) AS missing_ids FROM experiment
UNION ALL
SELECT 'laboratory' AS table_name, 'managingentityid' AS column_name, count(*) FILTER (WHERE managingentityid IS NOT NULL AND managingentityid NOT IN (SELECT entityid FROM researchentity WHERE entityid IS NOT NULL)) AS violations,
       count(DISTINCT managingentityid) FILTER (WHERE managingentityid IS NOT NULL AND managingentityid NOT IN (SELECT entityid FROM researchentity WHERE entityid IS NOT NULL)) AS missing_ids FROM laboratory
UNION ALL
SELECT 'laboratory_with_array' AS table_name, 'managingentityid' AS column_name, count(*) FILTER (WHERE managingentityid IS NOT NULL AND managingentityid NOT IN (SELECT entityid FROM researchentity WHERE entityid IS NOT NULL)) AS violations,
       count(DISTINCT managingentityid) FILTER (WHERE managingentityid IS NOT NULL AND managingentityid NOT IN (SELECT entityid FROM researchentity WHERE entityid IS NOT NULL)) AS missing_ids FROM laboratory_with_array
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'experimentid' AS column_name, count(*) FILTER (WHERE experimentid IS NOT NULL AND experimentid NOT IN (SELECT experimentid FROM experiment WHERE experimentid IS NOT NULL)) AS violations,
       count(DISTINCT experimentid) FILTER (WHERE experimentid IS NOT NULL AND experimentid NOT IN (SELECT experimentid FROM experiment WHERE experimentid IS NOT NULL)) AS missing_ids FROM experiment_bioagent
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'agentid' AS column_name, count(*) FILTER (WHERE agentid IS NOT NULL AND agentid NOT IN (SELECT agentid FROM bioagent WHERE agentid IS NOT NULL)) AS violations,
       count(DISTINCT agentid) FILTER (WHERE agentid IS NOT NULL AND agentid NOT IN (SELECT agentid FROM bioagent WHERE agentid IS NOT NULL)) AS missing_ids FROM experiment_bioagent
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'laboratoryid' AS column_name, count(*) FILTER (WHERE laboratoryid IS NOT NULL AND laboratoryid NOT IN (SELECT laboratoryid FROM laboratory WHERE laboratoryid IS NOT NULL)) AS violations,
       count(DISTINCT laboratoryid) FILTER (WHERE laboratoryid IS NOT NULL AND laboratoryid NOT IN (SELECT laboratoryid FROM laboratory WHERE laboratoryid IS NOT NULL)) AS missing_ids FROM laboratoryinspection
UNION ALL
SELECT 'incident' AS table_name, 'laboratoryid' AS column_name, count(*) FILTER (WHERE laboratoryid IS NOT NULL AND laboratoryid NOT IN (SELECT laboratoryid FROM laboratory WHERE laboratoryid IS NOT NULL)) AS violations,
       count(DISTINCT laboratoryid) FILTER (WHERE laboratoryid IS NOT NULL AND laboratoryid NOT IN (SELECT laboratoryid FROM laboratory WHERE laboratoryid IS NOT NULL)) AS missing_ids FROM incident
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'inspectorid' AS column_name, count(*) FILTER (WHERE inspectorid IS NOT NULL AND inspectorid NOT IN (SELECT inspectorid FROM inspector WHERE inspectorid IS NOT NULL)) AS violations,
       count(DISTINCT inspectorid) FILTER (WHERE inspectorid IS NOT NULL AND inspectorid NOT IN (SELECT inspectorid FROM inspector WHERE inspectorid IS NOT NULL)) AS missing_ids FROM laboratoryinspection
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'reviewedbyfacilitatorid' AS column_name, count(*) FILTER (WHERE reviewedbyfacilitatorid IS NOT NULL AND reviewedbyfacilitatorid NOT IN (SELECT facilitatorid FROM facilitator WHERE facilitatorid IS NOT NULL)) AS violations,
       count(DISTINCT reviewedbyfacilitatorid) FILTER (WHERE reviewedbyfacilitatorid IS NOT NULL AND reviewedbyfacilitatorid NOT IN (SELECT facilitatorid FROM facilitator WHERE facilitatorid IS NOT NULL)) AS missing_ids FROM laboratoryinspection
UNION ALL
SELECT 'incident' AS table_name, 'investigatedbyfacilitatorid' AS column_name, count(*) FILTER (WHERE investigatedbyfacilitatorid IS NOT NULL AND investigatedbyfacilitatorid NOT IN (SELECT facilitatorid FROM facilitator WHERE facilitatorid IS NOT NULL)) AS violations,
       count(DISTINCT investigatedbyfacilitatorid) FILTER (WHERE investigatedbyfacilitatorid IS NOT NULL AND investigatedbyfacilitatorid NOT IN (SELECT facilitatorid FROM facilitator WHERE facilitatorid IS NOT NULL)) AS missing_ids FROM incident
