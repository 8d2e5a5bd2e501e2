-- Values outside each allowed range, with the smallest and largest offenders.
SELECT 'laboratory' AS table_name, 'safetylevel' AS column_name, count(*) FILTER (WHERE safetylevel IS NOT NULL AND (safetylevel < 0 OR safetylevel > 3)) AS violations,
       min(CAST(safetylevel AS DOUBLE)) FILTER (WHERE safetylevel IS NOT NULL AND (safetylevel < 0 OR safetylevel > 3)) AS min_bad, max(CAST(safetylevel AS DOUBLE)) FILTER (WHERE safetylevel IS NOT NULL AND (safetylevel < 0 OR safetylevel > 3)) AS max_bad FROM laboratory
UNION ALL
SELECT 'laboratory_with_array' AS table_name, 'safetylevel' AS column_name, count(*) FILTER (WHERE safetylevel IS NOT NULL AND (safetylevel < 0 OR safetylevel > 3)) AS violations,
       min(CAST(safetylevel AS DOUBLE)) FILTER (WHERE safetylevel IS NOT NULL AND (safetylevel < 0 OR safetylevel > 3)) AS min_bad, max(CAST(safetylevel AS DOUBLE)) FILTER (WHERE safetylevel IS NOT NULL AND (safetylevel < 0 OR safetylevel > 3)) AS max_bad FROM laboratory_with_array
UNION ALL
SELECT 'incident' AS table_name, 'threatlevel' AS column_name, count(*) FILTER (WHERE threatlevel IS NOT NULL AND (threatlevel < 1 OR threatlevel > 5)) AS violations,
       min(CAST(threatlevel AS DOUBLE)) FILTER (WHERE threatlevel IS NOT NULL AND (threatlevel < 1 OR threatlevel > 5)) AS min_bad, max(CAST(threatlevel AS DOUBLE)) FILTER (WHERE threatlevel IS NOT NULL AND (threatlevel < 1 OR threatlevel > 5)) AS max_bad FROM incident
UNION ALL
SELECT 'experiment_bioagent' AS table_name, 'agentquantity' AS column_name, count(*) FILTER (WHERE agentquantity IS NOT NULL AND (agentquantity < 0)) AS violations,
       min(CAST(agentquantity AS DOUBLE)) FILTER (WHERE agentquantity IS NOT NULL AND (agentquantity < 0)) AS min_bad, max(CAST(agentquantity AS DOUBLE)) FILTER (WHERE agentquantity IS NOT NULL AND (agentquantity < 0)) AS max_bad FROM experiment_bioagent
