-- Open-incident queue after accepted reports, assignments and closures valid at their time.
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
  FROM (SELECT DISTINCT ON (post_id) * FROM form_posts WHERE route = 'add_incident')
),
inc_ok AS (
  SELECT * FROM p
  WHERE labid IN (SELECT laboratoryid FROM laboratory)
    AND reportdate IS NOT NULL AND occurdate IS NOT NULL AND threatlevel BETWEEN 1 AND 5
    AND inctype IN ('theft', 'spill', 'loss', 'other') AND incsummary IS NOT NULL
    AND occurdate < reportdate AND reportdate < CAST(timezone('UTC', posted_at) AS DATE)
),
added AS (
  SELECT (SELECT coalesce(max(incidentid), 0) FROM incident) + row_number() OVER (ORDER BY post_id) AS incidentid,
         post_id, labid AS laboratoryid, reportdate AS incidentreporteddate, occurdate AS incidentoccurreddate,
         threatlevel, inctype AS incidenttype, incsummary AS incidentsummary,
         CAST(NULL AS BIGINT) AS investigatedbyfacilitatorid, 'open' AS investigationstatus,
         CAST(timezone('UTC', posted_at) AS DATE) AS investigationopendate, CAST(NULL AS DATE) AS investigationcloseddate
  FROM inc_ok
),
ap AS (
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
  FROM (SELECT DISTINCT ON (post_id) * FROM form_posts WHERE route = 'assign_investigation')
),
cp AS (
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
  FROM (SELECT DISTINCT ON (post_id) * FROM form_posts WHERE route = 'close_investigation')
),
allinc AS (
  SELECT incidentid, laboratoryid, incidentreporteddate, incidentoccurreddate, threatlevel, incidenttype,
         incidentsummary, investigatedbyfacilitatorid, investigationstatus, investigationopendate,
         investigationcloseddate, -9223372036854775808 AS since
  FROM incident
  UNION ALL
  SELECT incidentid, laboratoryid, incidentreporteddate, incidentoccurreddate, threatlevel, incidenttype,
         incidentsummary, investigatedbyfacilitatorid, investigationstatus, investigationopendate,
         investigationcloseddate, post_id AS since
  FROM added
),
ids AS (SELECT incidentid, min(since) AS since, any_value(incidentreporteddate) AS rep FROM allinc GROUP BY incidentid),
aok AS (
  SELECT ap.* FROM ap JOIN ids ON ids.incidentid = ap.incid
  WHERE ap.actor_id IN (SELECT facilitatorid FROM facilitator WHERE facilitatorid IS NOT NULL)
    AND ids.since < ap.post_id AND ap.opendate > ids.rep
),
alast AS (SELECT incid, arg_max(actor_id, post_id) AS f, arg_max(opendate, post_id) AS od FROM aok GROUP BY incid),
cok AS (
  SELECT cp.* FROM cp JOIN ids ON ids.incidentid = cp.incid
  WHERE ids.since < cp.post_id AND cp.closedate IS NOT NULL
),
clast AS (SELECT incid, arg_max(closedate, post_id) AS cd FROM cok GROUP BY incid),
final AS (
  SELECT n.incidentid, n.laboratoryid, n.incidentreporteddate, n.incidentoccurreddate, n.threatlevel, n.incidenttype,
         n.incidentsummary,
         CASE WHEN alast.incid IS NULL THEN n.investigatedbyfacilitatorid ELSE alast.f END AS investigatedbyfacilitatorid,
         CASE WHEN clast.incid IS NULL THEN n.investigationstatus ELSE 'closed' END AS investigationstatus,
         CASE WHEN alast.incid IS NULL THEN n.investigationopendate ELSE alast.od END AS investigationopendate,
         CASE WHEN clast.incid IS NULL THEN n.investigationcloseddate ELSE clast.cd END AS investigationcloseddate
  FROM allinc n
  LEFT JOIN alast ON alast.incid = n.incidentid
  LEFT JOIN clast ON clast.incid = n.incidentid
)
SELECT DISTINCT f.incidentid, f.laboratoryid, r.entityname, f.incidentreporteddate, f.incidentoccurreddate,
       f.threatlevel, f.incidenttype, f.incidentsummary, f.investigationopendate, f.investigationcloseddate,
       f.investigatedbyfacilitatorid
FROM final f
JOIN laboratory l ON l.laboratoryid = f.laboratoryid
JOIN researchentity r ON r.entityid = l.managingentityid
WHERE coalesce(f.investigationstatus, 'open') = 'open'
