-- Every experiment with its entity and approving administrator.
SELECT e.experimentid, e.experimentstatus, e.experimentstartdate, e.experimentcloseddate,
       r.entityname, a.administratorid, a.adminname
FROM experiment e
JOIN researchentity r ON r.entityid = e.entityid
JOIN administrator a ON a.administratorid = r.approvedbyadministratorid
