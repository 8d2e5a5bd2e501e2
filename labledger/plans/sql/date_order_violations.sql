-- Rows breaking each strict date ordering, and their distinct ids.
SELECT 'experiment_closed_after_start' AS rule, 'experiment' AS table_name, count(*) FILTER (WHERE experimentstartdate IS NOT NULL AND experimentcloseddate IS NOT NULL AND experimentstartdate >= experimentcloseddate) AS violations,
       count(DISTINCT experimentid) FILTER (WHERE experimentstartdate IS NOT NULL AND experimentcloseddate IS NOT NULL AND experimentstartdate >= experimentcloseddate) AS distinct_ids FROM experiment
UNION ALL
SELECT 'incident_occurred_before_reported' AS rule, 'incident' AS table_name, count(*) FILTER (WHERE incidentoccurreddate IS NOT NULL AND incidentreporteddate IS NOT NULL AND incidentoccurreddate >= incidentreporteddate) AS violations,
       count(DISTINCT incidentid) FILTER (WHERE incidentoccurreddate IS NOT NULL AND incidentreporteddate IS NOT NULL AND incidentoccurreddate >= incidentreporteddate) AS distinct_ids FROM incident
UNION ALL
SELECT 'incident_opened_after_reported' AS rule, 'incident' AS table_name, count(*) FILTER (WHERE incidentreporteddate IS NOT NULL AND investigationopendate IS NOT NULL AND incidentreporteddate >= investigationopendate) AS violations,
       count(DISTINCT incidentid) FILTER (WHERE incidentreporteddate IS NOT NULL AND investigationopendate IS NOT NULL AND incidentreporteddate >= investigationopendate) AS distinct_ids FROM incident
