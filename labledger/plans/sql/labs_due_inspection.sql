-- Laboratories with a known owner and no passing routine/ad-hoc inspection since the cutoff day.
SELECT l.laboratoryid, l.safetylevel, r.entityname, r.contactfirstname, r.contactlastname,
       r.contactphonenumber, r.contactemailaddress
FROM laboratory l
JOIN researchentity r ON r.entityid = l.managingentityid
WHERE NOT EXISTS (
  SELECT 1 FROM laboratoryinspection i
  WHERE i.laboratoryid = l.laboratoryid
    AND i.inspectionoutcome = 'successful' AND i.inspectiontype IN ('routine', 'ad-hoc')
    AND i.scheduleddate >= DATE '2025-07-02')
