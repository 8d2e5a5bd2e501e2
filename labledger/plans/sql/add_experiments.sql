-- Accepted experiment registrations with new ids after the stored maximum.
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
  FROM (SELECT DISTINCT ON (post_id) * FROM form_posts WHERE route = 'add_experiment')
),
ok AS (
  SELECT * FROM p
  WHERE actor_id IN (SELECT entityid FROM researchentity WHERE entityid IS NOT NULL)
    AND exstatus IN ('design', 'initiated', 'in-progress', 'closed', 'cancelled', 'on-hold')
    AND startdate IS NOT NULL
    AND (enddate_blank OR enddate > startdate)
)
SELECT (SELECT coalesce(max(experimentid), 0) FROM experiment) + row_number() OVER (ORDER BY post_id) AS experimentid,
       post_id, actor_id AS entityid, exstatus AS experimentstatus, startdate AS experimentstartdate,
       CASE WHEN enddate_blank THEN NULL ELSE enddate END AS experimentcloseddate
FROM ok
