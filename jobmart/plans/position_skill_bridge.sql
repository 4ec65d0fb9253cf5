-- Expected result of position_skill_bridge: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
positions AS (
  SELECT DISTINCT job_link, regexp_replace(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS position
  FROM job_postings WHERE job_link IN (SELECT job_link FROM posting_skills) AND regexp_replace(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') <> ''
),
sizes AS (SELECT position, count(*) AS size FROM positions GROUP BY position),
core AS (
  SELECT position, skill, count(*) / any_value(size) AS share
  FROM positions JOIN posting_skills USING (job_link) JOIN sizes USING (position)
  GROUP BY position, skill HAVING count(*) / any_value(size) >= 0.1
),
starts AS (SELECT DISTINCT position AS from_position FROM core)
SELECT from_position, t.position AS to_position,
       coalesce(sum(t.share) FILTER (WHERE f.skill IS NOT NULL), 0) / sum(t.share) AS coverage,
       coalesce(list(t.skill ORDER BY t.share DESC, t.skill) FILTER (WHERE f.skill IS NULL), []) AS missing_skills
FROM starts JOIN core t ON t.position <> from_position
LEFT JOIN core f ON f.position = from_position AND f.skill = t.skill
GROUP BY from_position, t.position
