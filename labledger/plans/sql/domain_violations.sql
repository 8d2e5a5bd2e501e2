-- Values outside each allowed value list, with the distinct offending values.
SELECT 'bioagent' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NOT NULL AND category NOT IN ('plant', 'haemorrhagic', 'tick-borne', 'other')) AS violations,
       coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL AND category NOT IN ('plant', 'haemorrhagic', 'tick-borne', 'other'))), CAST([] AS VARCHAR[])) AS bad_values FROM bioagent
UNION ALL
SELECT 'experiment' AS table_name, 'experimentstatus' AS column_name, count(*) FILTER (WHERE experimentstatus IS NOT NULL AND experimentstatus NOT IN ('design', 'initiated', 'in-progress', 'closed', 'cancelled', 'on-hold')) AS violations,
       coalesce(list_sort(list(DISTINCT experimentstatus) FILTER (WHERE experimentstatus IS NOT NULL AND experimentstatus NOT IN ('design', 'initiated', 'in-progress', 'closed', 'cancelled', 'on-hold'))), CAST([] AS VARCHAR[])) AS bad_values FROM experiment
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'agentunitofmeasure' AS column_name, count(*) FILTER (WHERE agentunitofmeasure IS NOT NULL AND agentunitofmeasure NOT IN ('oz', 'l', 'ml', 'mL', 'L', 'kg', 'mg', 'Mg')) AS violations,
       coalesce(list_sort(list(DISTINCT agentunitofmeasure) FILTER (WHERE agentunitofmeasure IS NOT NULL AND agentunitofmeasure NOT IN ('oz', 'l', 'ml', 'mL', 'L', 'kg', 'mg', 'Mg'))), CAST([] AS VARCHAR[])) AS bad_values FROM experiment_bioagent
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'inspectiontype' AS column_name, count(*) FILTER (WHERE inspectiontype IS NOT NULL AND inspectiontype NOT IN ('routine', 'incident-based', 'ad-hoc')) AS violations,
       coalesce(list_sort(list(DISTINCT inspectiontype) FILTER (WHERE inspectiontype IS NOT NULL AND inspectiontype NOT IN ('routine', 'incident-based', 'ad-hoc'))), CAST([] AS VARCHAR[])) AS bad_values FROM laboratoryinspection
UNION ALL
SELECT 'laboratoryinspection' AS table_name, 'inspectionoutcome' AS column_name, count(*) FILTER (WHERE inspectionoutcome IS NOT NULL AND inspectionoutcome NOT IN ('failed', 'successful', 'inconclusive')) AS violations,
       coalesce(list_sort(list(DISTINCT inspectionoutcome) FILTER (WHERE inspectionoutcome IS NOT NULL AND inspectionoutcome NOT IN ('failed', 'successful', 'inconclusive'))), CAST([] AS VARCHAR[])) AS bad_values FROM laboratoryinspection
UNION ALL
SELECT 'incident' AS table_name, 'incidenttype' AS column_name, count(*) FILTER (WHERE incidenttype IS NOT NULL AND incidenttype NOT IN ('theft', 'spill', 'loss', 'other')) AS violations,
       coalesce(list_sort(list(DISTINCT incidenttype) FILTER (WHERE incidenttype IS NOT NULL AND incidenttype NOT IN ('theft', 'spill', 'loss', 'other'))), CAST([] AS VARCHAR[])) AS bad_values FROM incident
UNION ALL
SELECT 'incident' AS table_name, 'investigationstatus' AS column_name, count(*) FILTER (WHERE investigationstatus IS NOT NULL AND investigationstatus NOT IN ('open', 'closed')) AS violations,
       coalesce(list_sort(list(DISTINCT investigationstatus) FILTER (WHERE investigationstatus IS NOT NULL AND investigationstatus NOT IN ('open', 'closed'))), CAST([] AS VARCHAR[])) AS bad_values FROM incident
