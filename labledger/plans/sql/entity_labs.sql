-- Laboratories managed by entity 1.
SELECT laboratoryid, safetylevel, managingentityid, managedsincedate
FROM laboratory WHERE managingentityid = 1
