-- Display name of each distinct signed-in actor seen in the form posts.
WITH directory AS (
  SELECT 'entity' AS role, entityid AS actor_id, entityname AS name FROM researchentity
  UNION ALL
  SELECT 'administrator', administratorid, adminfirstname || ' ' || adminlastname FROM administrator
  UNION ALL
  SELECT 'inspector', inspectorid, inspectorfirstname || ' ' || inspectorlastname FROM inspector
  UNION ALL
  SELECT 'facilitator', facilitatorid, facilitatorfirstname || ' ' || facilitatorlastname FROM facilitator
), seen AS (
  SELECT DISTINCT actor_role, actor_id FROM form_posts WHERE actor_id IS NOT NULL
)
SELECT s.actor_role, s.actor_id, d.name
FROM seen s JOIN directory d ON d.role = s.actor_role AND d.actor_id = s.actor_id
