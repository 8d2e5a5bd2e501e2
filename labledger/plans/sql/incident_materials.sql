SELECT i.incidentid, i.laboratoryid, i.incidenttype, b.agentid, any_value(a.agentname), any_value(a.category),
       count(DISTINCT e.experimentid)
FROM (SELECT DISTINCT incidentid, laboratoryid, incidenttype,
             coalesce(incidentoccurreddate, incidentreporteddate) AS day FROM incident) i
JOIN laboratory l ON l.laboratoryid = i.laboratoryid
JOIN experiment e ON e.entityid = l.managingentityid
 AND e.experimentstatus IN ('in-progress', 'on-hold', 'closed')
 AND e.experimentstartdate <= i.day AND coalesce(e.experimentcloseddate, i.day) >= i.day
JOIN experiment_bioagent b ON b.experimentid = e.experimentid
LEFT JOIN bioagent a ON a.agentid = b.agentid
GROUP BY i.incidentid, i.laboratoryid, i.incidenttype, b.agentid
