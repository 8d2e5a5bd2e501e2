-- Distinct inspection rows.
SELECT DISTINCT * FROM laboratoryinspection
