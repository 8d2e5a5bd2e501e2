SELECT e.entityid, any_value(r.entityname), b.agentid, any_value(a.agentname), any_value(a.category),
       b.agentunitofmeasure, sum(b.agentquantity), count(DISTINCT e.experimentid)
FROM (SELECT DISTINCT * FROM experiment_bioagent WHERE agentquantity >= 0) b
JOIN experiment e ON e.experimentid = b.experimentid AND e.experimentstatus = 'in-progress'
LEFT JOIN researchentity r ON r.entityid = e.entityid
LEFT JOIN bioagent a ON a.agentid = b.agentid
GROUP BY e.entityid, b.agentid, b.agentunitofmeasure
