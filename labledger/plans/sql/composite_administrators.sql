-- Administrators with a composite name built from the flat columns.
SELECT administratorid, struct_pack(firstname := adminfirstname, lastname := adminlastname) AS adminname
FROM administrator
