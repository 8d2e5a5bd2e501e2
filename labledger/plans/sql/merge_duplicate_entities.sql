WITH named AS (
  SELECT entityid, entityname,
         CASE WHEN trim(entityname, ' ') = '' THEN entityid
              ELSE min(entityid) OVER (PARTITION BY lower(trim(entityname, ' '))) END AS stays
  FROM researchentity
), owned AS (
  SELECT 'l' AS kind, managingentityid AS entityid FROM laboratory
  UNION ALL SELECT 'r', managingentityid FROM laboratory_with_array
  UNION ALL SELECT 'e', entityid FROM experiment
), counts AS (
  SELECT stays, count(*) FILTER (WHERE kind = 'l') AS l, count(*) FILTER (WHERE kind = 'r') AS r,
         count(*) FILTER (WHERE kind = 'e') AS e
  FROM named JOIN owned USING (entityid) GROUP BY stays
)
SELECT n.entityid, n.entityname,
       coalesce((SELECT list(m.entityid ORDER BY m.entityid) FROM named m
                 WHERE m.stays = n.entityid AND m.entityid <> n.entityid), []),
       coalesce(l, 0), coalesce(r, 0), coalesce(e, 0)
FROM named n LEFT JOIN counts c ON c.stays = n.entityid
WHERE n.entityid = n.stays
