-- Id and display name of every actor of the four roles.
SELECT 'entity' AS role, entityid AS actor_id, entityname AS name FROM researchentity
UNION ALL
SELECT 'administrator', administratorid, adminfirstname || ' ' || adminlastname FROM administrator
UNION ALL
SELECT 'inspector', inspectorid, inspectorfirstname || ' ' || inspectorlastname FROM inspector
UNION ALL
SELECT 'facilitator', facilitatorid, facilitatorfirstname || ' ' || facilitatorlastname FROM facilitator
