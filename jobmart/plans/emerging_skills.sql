-- Expected result of emerging_skills: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
dates AS (
  SELECT DISTINCT job_link, CASE WHEN regexp_matches(substr(first_seen, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(first_seen, 1, 10), '%Y-%m-%d') AS DATE) END AS first_seen FROM job_postings
  WHERE job_link <> '' AND CASE WHEN regexp_matches(substr(first_seen, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(first_seen, 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL
),
skilled AS (SELECT DISTINCT job_link FROM posting_skills),
early AS (SELECT DISTINCT job_link FROM dates WHERE first_seen >= DATE '2023-12-01' AND first_seen < DATE '2024-02-01'
          AND job_link IN (SELECT job_link FROM skilled)),
late AS (SELECT DISTINCT job_link FROM dates WHERE first_seen >= DATE '2024-02-01' AND first_seen < DATE '2024-04-01'
          AND job_link IN (SELECT job_link FROM skilled)),
e AS (SELECT skill, count(*) / (SELECT count(*) FROM early) AS early_share FROM posting_skills JOIN early USING (job_link) GROUP BY skill),
l AS (SELECT skill, count(*) / (SELECT count(*) FROM late) AS late_share FROM posting_skills JOIN late USING (job_link) GROUP BY skill),
b AS (SELECT coalesce(e.skill, l.skill) AS skill, coalesce(early_share, 0.0) AS early_share, coalesce(late_share, 0.0) AS late_share
      FROM e FULL JOIN l ON e.skill = l.skill)
SELECT CAST(row_number() OVER (ORDER BY late_share - early_share DESC, skill) AS INTEGER) AS rank,
       skill, early_share, late_share, late_share - early_share AS growth
FROM b ORDER BY growth DESC, skill LIMIT 20
