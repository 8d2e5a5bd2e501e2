-- Experiments of entities approved by administrators surnamed Vantor, by start date.
SELECT r.entityname, a.adminname, e.experimentstatus, e.experimentstartdate,
       e.experimentcloseddate
FROM administrator a
JOIN researchentity r ON r.approvedbyadministratorid = a.administratorid
JOIN experiment e ON e.entityid = r.entityid
WHERE a.adminname.lastname = 'Vantor'
ORDER BY e.experimentstartdate ASC NULLS LAST
