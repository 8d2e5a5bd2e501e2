-- Materials of initiated experiments, ordered by experiment, agent name, strain.
SELECT eb.experimentid, b.agentname, b.strainname, b.category,
       eb.agentquantity, eb.agentunitofmeasure
FROM experiment_bioagent eb
JOIN bioagent b ON b.agentid = eb.agentid
WHERE eb.experimentid IN (SELECT experimentid FROM experiment WHERE experimentstatus = 'initiated')
ORDER BY eb.experimentid ASC NULLS LAST, b.agentname ASC NULLS LAST, b.strainname ASC NULLS LAST
