-- Incidents whose summary has both words freezer and leaking.
SELECT DISTINCT incidentid, laboratoryid, incidentreporteddate, incidenttype, investigationstatus
FROM incident
WHERE list_has_all(regexp_extract_all(lower(incidentsummary), '[\p{L}\p{Nd}]+'),
                   ['freezer', 'leaking'])
