WITH allowed(table_name, column_name, value) AS (VALUES
  ('bioagent', 'category', 'plant'), ('bioagent', 'category', 'haemorrhagic'),
  ('bioagent', 'category', 'tick-borne'), ('bioagent', 'category', 'other'),
  ('experiment', 'experimentstatus', 'design'), ('experiment', 'experimentstatus', 'initiated'),
  ('experiment', 'experimentstatus', 'in-progress'), ('experiment', 'experimentstatus', 'closed'),
  ('experiment', 'experimentstatus', 'cancelled'), ('experiment', 'experimentstatus', 'on-hold'),
  ('experiment_bioagent', 'agentunitofmeasure', 'oz'), ('experiment_bioagent', 'agentunitofmeasure', 'l'),
  ('experiment_bioagent', 'agentunitofmeasure', 'ml'), ('experiment_bioagent', 'agentunitofmeasure', 'mL'),
  ('experiment_bioagent', 'agentunitofmeasure', 'L'), ('experiment_bioagent', 'agentunitofmeasure', 'kg'),
  ('experiment_bioagent', 'agentunitofmeasure', 'mg'), ('experiment_bioagent', 'agentunitofmeasure', 'Mg'),
  ('laboratoryinspection', 'inspectiontype', 'routine'), ('laboratoryinspection', 'inspectiontype', 'incident-based'),
  ('laboratoryinspection', 'inspectiontype', 'ad-hoc'), ('laboratoryinspection', 'inspectionoutcome', 'failed'),
  ('laboratoryinspection', 'inspectionoutcome', 'successful'), ('laboratoryinspection', 'inspectionoutcome', 'inconclusive'),
  ('incident', 'incidenttype', 'theft'), ('incident', 'incidenttype', 'spill'), ('incident', 'incidenttype', 'loss'),
  ('incident', 'incidenttype', 'other'), ('incident', 'investigationstatus', 'open'), ('incident', 'investigationstatus', 'closed')
), stored AS (
  SELECT 'bioagent' AS table_name, 'category' AS column_name, category AS value FROM bioagent
  UNION ALL SELECT 'experiment', 'experimentstatus', experimentstatus FROM experiment
  UNION ALL SELECT 'experiment_bioagent', 'agentunitofmeasure', agentunitofmeasure FROM experiment_bioagent
  UNION ALL SELECT 'laboratoryinspection', 'inspectiontype', inspectiontype FROM laboratoryinspection
  UNION ALL SELECT 'laboratoryinspection', 'inspectionoutcome', inspectionoutcome FROM laboratoryinspection
  UNION ALL SELECT 'incident', 'incidenttype', incidenttype FROM incident
  UNION ALL SELECT 'incident', 'investigationstatus', investigationstatus FROM incident
)
SELECT s.table_name, s.column_name, s.value, a.value, count(*)
FROM stored s JOIN allowed a
  ON a.table_name = s.table_name AND a.column_name = s.column_name
 AND (trim(s.value, ' ') = a.value
      OR s.column_name <> 'agentunitofmeasure' AND lower(trim(s.value, ' ')) = a.value)
WHERE (s.table_name, s.column_name, s.value) NOT IN (SELECT (table_name, column_name, value) FROM allowed)
GROUP BY ALL
