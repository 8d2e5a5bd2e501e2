-- Experiments of entity 1.
SELECT experimentid, entityid, experimentstatus, experimentstartdate, experimentcloseddate
FROM experiment WHERE entityid = 1
