-- Lower-cased certification lexeme to laboratory.
SELECT DISTINCT lower(c) AS lexeme, laboratoryid
FROM (SELECT laboratoryid, unnest(inspectioncertifications) AS c FROM laboratory_with_array)
WHERE c IS NOT NULL
