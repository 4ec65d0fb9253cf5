-- Expected result of skill_vocabulary: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH t AS (
  SELECT job_link, token, lower(trim(regexp_replace(token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token FROM job_skills WHERE job_skills IS NOT NULL)
),
t2 AS (SELECT * FROM t WHERE skill <> ''),
links AS (SELECT skill, count(DISTINCT job_link) AS links FROM t2 WHERE job_link <> '' GROUP BY skill),
sp AS (SELECT skill, token, count(*) AS n FROM t2 GROUP BY skill, token),
top AS (SELECT skill, token AS top_spelling FROM (SELECT *, row_number() OVER (PARTITION BY skill ORDER BY n DESC, token) AS rn FROM sp) WHERE rn = 1),
cnt AS (SELECT skill, count(*) AS spellings FROM sp GROUP BY skill)
SELECT cnt.skill, coalesce(links.links, 0) AS links, cnt.spellings, top.top_spelling
FROM cnt JOIN top USING (skill) LEFT JOIN links USING (skill)
