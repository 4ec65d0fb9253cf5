-- Expected result of skill_cooccurrence: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
sup AS (SELECT skill, count(*) AS n FROM posting_skills GROUP BY skill),
p AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
      FROM posting_skills a JOIN posting_skills b ON a.job_link = b.job_link AND a.skill < b.skill
      GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT p.skill_a, p.skill_b, p.postings, sa.n AS postings_a, sb.n AS postings_b
FROM p JOIN sup sa ON sa.skill = p.skill_a JOIN sup sb ON sb.skill = p.skill_b
