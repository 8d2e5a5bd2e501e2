WITH sound AS (
  SELECT * FROM laboratory
  WHERE safetylevel BETWEEN 0 AND 3 AND managedsincedate IS NOT NULL
    AND managingentityid IN (SELECT entityid FROM researchentity)
)
SELECT r.laboratoryid,
       coalesce(s.safetylevel, r.safetylevel), coalesce(s.managingentityid, r.managingentityid),
       coalesce(s.managedsincedate, r.managedsincedate),
       r.inspectionschedule, r.inspectioncertifications,
       CASE WHEN s.laboratoryid IS NOT NULL
                 AND (s.safetylevel, s.managingentityid, s.managedsincedate)
                     IS DISTINCT FROM (r.safetylevel, r.managingentityid, r.managedsincedate)
            THEN 'updated' ELSE 'unchanged' END AS change
FROM laboratory_with_array r LEFT JOIN sound s USING (laboratoryid)
UNION ALL
SELECT *, NULL, NULL, 'inserted' FROM sound
WHERE laboratoryid NOT IN (SELECT laboratoryid FROM laboratory_with_array)
