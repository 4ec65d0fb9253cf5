-- Expected result of backfill_skills: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
vocab AS (
  SELECT skill FROM (
    SELECT DISTINCT job_link, lower(trim(regexp_replace(token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
    FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token FROM job_skills WHERE job_skills IS NOT NULL)
    WHERE job_link <> ''
  ) WHERE skill <> '' GROUP BY skill HAVING count(*) >= 5
),
texts AS (SELECT DISTINCT job_link, lower(regexp_replace(job_summary, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS text FROM job_summaries WHERE job_summary IS NOT NULL),
cand AS (SELECT t.job_link, t.text, v.skill FROM texts t JOIN vocab v ON contains(t.text, v.skill)),
tagged AS (SELECT DISTINCT job_link, skill FROM cand
           WHERE regexp_matches(text, '(^|[^\p{L}\p{N}])' || regexp_escape(skill) || '([^\p{L}\p{N}]|$)'))
SELECT job_link, skill, 'extracted' AS source FROM posting_skills
UNION ALL
SELECT job_link, skill, 'summary' FROM tagged
WHERE job_link IN (SELECT job_link FROM links) AND job_link NOT IN (SELECT job_link FROM posting_skills)
