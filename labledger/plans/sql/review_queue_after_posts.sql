-- Review queue after accepted inspection reports and reviews valid at their time.
WITH p AS (
  SELECT post_id, posted_at, route, actor_role, actor_id, form,
    CASE WHEN regexp_full_match(nullif(trim(form.expid), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.expid), '') AS BIGINT) END AS expid,
    CASE WHEN regexp_full_match(nullif(trim(form.labid), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.labid), '') AS BIGINT) END AS labid,
    CASE WHEN regexp_full_match(nullif(trim(form.inspectorid), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.inspectorid), '') AS BIGINT) END AS inspectorid,
    CASE WHEN regexp_full_match(nullif(trim(form.incid), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.incid), '') AS BIGINT) END AS incid,
    CASE WHEN regexp_full_match(nullif(trim(form.safetylevel), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.safetylevel), '') AS INTEGER) END AS safetylevel,
    CASE WHEN regexp_full_match(nullif(trim(form.threatlevel), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.threatlevel), '') AS INTEGER) END AS threatlevel,
    CASE WHEN regexp_full_match(nullif(trim(form.startdate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.startdate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.startdate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.startdate), ''), '%m/%d/%Y') AS DATE) END AS startdate,
    CASE WHEN regexp_full_match(nullif(trim(form.enddate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.enddate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.enddate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.enddate), ''), '%m/%d/%Y') AS DATE) END AS enddate,
    CASE WHEN regexp_full_match(nullif(trim(form.msdate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.msdate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.msdate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.msdate), ''), '%m/%d/%Y') AS DATE) END AS msdate,
    CASE WHEN regexp_full_match(nullif(trim(form.scheddate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.scheddate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.scheddate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.scheddate), ''), '%m/%d/%Y') AS DATE) END AS scheddate,
    CASE WHEN regexp_full_match(nullif(trim(form.reportdate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.reportdate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.reportdate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.reportdate), ''), '%m/%d/%Y') AS DATE) END AS reportdate,
    CASE WHEN regexp_full_match(nullif(trim(form.occurdate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.occurdate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.occurdate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.occurdate), ''), '%m/%d/%Y') AS DATE) END AS occurdate,
    CASE WHEN regexp_full_match(nullif(trim(form.opendate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.opendate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.opendate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.opendate), ''), '%m/%d/%Y') AS DATE) END AS opendate,
    CASE WHEN regexp_full_match(nullif(trim(form.closedate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.closedate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.closedate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.closedate), ''), '%m/%d/%Y') AS DATE) END AS closedate,
    form.exstatus AS exstatus,
    form.insptype AS insptype,
    form.inspoutcome AS inspoutcome,
    form.inspnotes AS inspnotes,
    form.inctype AS inctype,
    form.incsummary AS incsummary,
    nullif(trim(form.enddate), '') IS NULL AS enddate_blank,
    form.schedule AS schedule,
    form.certifications AS certifications
  FROM (SELECT DISTINCT ON (post_id) * FROM form_posts WHERE route = 'add_inspection')
),
cand AS (
  SELECT * FROM p
  WHERE labid IN (SELECT laboratoryid FROM laboratory)
    AND actor_id IN (SELECT inspectorid FROM inspector WHERE inspectorid IS NOT NULL)
    AND scheddate IS NOT NULL AND insptype IN ('routine', 'incident-based', 'ad-hoc') AND inspoutcome IN ('failed', 'successful', 'inconclusive')
    AND NOT EXISTS (SELECT 1 FROM laboratoryinspection i
                    WHERE i.laboratoryid = p.labid AND i.inspectorid = p.actor_id AND i.scheduleddate = p.scheddate)
),
added AS (
  SELECT labid AS laboratoryid, actor_id AS inspectorid, scheddate AS scheduleddate, insptype AS inspectiontype,
         inspoutcome AS inspectionoutcome, inspnotes AS inspectionnotes,
         CAST(NULL AS BIGINT) AS reviewedbyfacilitatorid, post_id
  FROM (SELECT *, row_number() OVER (PARTITION BY labid, actor_id, scheddate ORDER BY post_id) AS rn FROM cand)
  WHERE rn = 1
),
rp AS (
  SELECT post_id, posted_at, route, actor_role, actor_id, form,
    CASE WHEN regexp_full_match(nullif(trim(form.expid), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.expid), '') AS BIGINT) END AS expid,
    CASE WHEN regexp_full_match(nullif(trim(form.labid), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.labid), '') AS BIGINT) END AS labid,
    CASE WHEN regexp_full_match(nullif(trim(form.inspectorid), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.inspectorid), '') AS BIGINT) END AS inspectorid,
    CASE WHEN regexp_full_match(nullif(trim(form.incid), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.incid), '') AS BIGINT) END AS incid,
    CASE WHEN regexp_full_match(nullif(trim(form.safetylevel), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.safetylevel), '') AS INTEGER) END AS safetylevel,
    CASE WHEN regexp_full_match(nullif(trim(form.threatlevel), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(form.threatlevel), '') AS INTEGER) END AS threatlevel,
    CASE WHEN regexp_full_match(nullif(trim(form.startdate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.startdate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.startdate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.startdate), ''), '%m/%d/%Y') AS DATE) END AS startdate,
    CASE WHEN regexp_full_match(nullif(trim(form.enddate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.enddate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.enddate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.enddate), ''), '%m/%d/%Y') AS DATE) END AS enddate,
    CASE WHEN regexp_full_match(nullif(trim(form.msdate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.msdate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.msdate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.msdate), ''), '%m/%d/%Y') AS DATE) END AS msdate,
    CASE WHEN regexp_full_match(nullif(trim(form.scheddate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.scheddate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.scheddate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.scheddate), ''), '%m/%d/%Y') AS DATE) END AS scheddate,
    CASE WHEN regexp_full_match(nullif(trim(form.reportdate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.reportdate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.reportdate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.reportdate), ''), '%m/%d/%Y') AS DATE) END AS reportdate,
    CASE WHEN regexp_full_match(nullif(trim(form.occurdate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.occurdate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.occurdate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.occurdate), ''), '%m/%d/%Y') AS DATE) END AS occurdate,
    CASE WHEN regexp_full_match(nullif(trim(form.opendate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.opendate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.opendate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.opendate), ''), '%m/%d/%Y') AS DATE) END AS opendate,
    CASE WHEN regexp_full_match(nullif(trim(form.closedate), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(trim(form.closedate), ''), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(nullif(trim(form.closedate), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nullif(trim(form.closedate), ''), '%m/%d/%Y') AS DATE) END AS closedate,
    form.exstatus AS exstatus,
    form.insptype AS insptype,
    form.inspoutcome AS inspoutcome,
    form.inspnotes AS inspnotes,
    form.inctype AS inctype,
    form.incsummary AS incsummary,
    nullif(trim(form.enddate), '') IS NULL AS enddate_blank,
    form.schedule AS schedule,
    form.certifications AS certifications
  FROM (SELECT DISTINCT ON (post_id) * FROM form_posts WHERE route = 'review_inspection')
),
allinsp AS (
  SELECT *, -9223372036854775808 AS since FROM laboratoryinspection
  UNION ALL
  SELECT laboratoryid, inspectorid, scheduleddate, inspectiontype, inspectionoutcome, inspectionnotes,
         reviewedbyfacilitatorid, post_id AS since FROM added
),
ok AS (
  SELECT * FROM rp
  WHERE actor_id IN (SELECT facilitatorid FROM facilitator WHERE facilitatorid IS NOT NULL)
    AND EXISTS (SELECT 1 FROM allinsp i
                WHERE i.laboratoryid = rp.labid AND i.inspectorid = rp.inspectorid
                  AND i.scheduleddate = rp.scheddate AND i.since < rp.post_id)
),
last AS (SELECT labid, inspectorid, scheddate, arg_max(actor_id, post_id) AS rv FROM ok GROUP BY ALL),
final AS (
  SELECT i.*, coalesce(last.rv, i.reviewedbyfacilitatorid) AS reviewer
  FROM allinsp i
  LEFT JOIN last ON last.labid = i.laboratoryid AND last.inspectorid = i.inspectorid AND last.scheddate = i.scheduleddate
)
SELECT f.laboratoryid, l.safetylevel, r.entityname, f.scheduleddate, f.inspectiontype, f.inspectionoutcome,
       f.inspectionnotes
FROM final f
JOIN laboratory l ON l.laboratoryid = f.laboratoryid
JOIN researchentity r ON r.entityid = l.managingentityid
WHERE f.inspectionoutcome IS NOT NULL AND f.reviewer IS NULL
