-- Expected result of refresh_dashboard: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT 'posting_skills' AS table_name, count(*) AS rows FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
)
SELECT job_link, skill FROM posting_skills)
UNION ALL
SELECT 'top_skills', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
c AS (SELECT skill, count(*) AS postings FROM posting_skills GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, skill) AS INTEGER) AS rank, skill, postings
FROM c ORDER BY postings DESC, skill LIMIT 10)
UNION ALL
SELECT 'top_skills_by_country', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
grp AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS country FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
c AS (SELECT country, skill, count(*) AS postings FROM grp JOIN posting_skills USING (job_link) GROUP BY country, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY postings DESC, skill) AS rn FROM c)
SELECT country, CAST(rn AS INTEGER) AS rank, skill, postings FROM r WHERE rn <= 10)
UNION ALL
SELECT 'top_skills_by_city', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
grp AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS country, NULLIF(regexp_replace(search_city, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS city FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL AND NULLIF(regexp_replace(search_city, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
c AS (SELECT country, city, skill, count(*) AS postings FROM grp JOIN posting_skills USING (job_link) GROUP BY country, city, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY postings DESC, skill) AS rn FROM c)
SELECT country, city, CAST(rn AS INTEGER) AS rank, skill, postings FROM r WHERE rn <= 5)
UNION ALL
SELECT 'top_skills_by_search_position', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
grp AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS search_position FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
c AS (SELECT search_position, skill, count(*) AS postings FROM grp JOIN posting_skills USING (job_link) GROUP BY search_position, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY search_position ORDER BY postings DESC, skill) AS rn FROM c)
SELECT search_position, CAST(rn AS INTEGER) AS rank, skill, postings FROM r WHERE rn <= 10)
UNION ALL
SELECT 'top_skills_by_level', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
grp AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(job_level, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS job_level FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(job_level, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
c AS (SELECT job_level, skill, count(*) AS postings FROM grp JOIN posting_skills USING (job_link) GROUP BY job_level, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY job_level ORDER BY postings DESC, skill) AS rn FROM c)
SELECT job_level, CAST(rn AS INTEGER) AS rank, skill, postings FROM r WHERE rn <= 10)
UNION ALL
SELECT 'top_skills_by_work_type', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
grp AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(job_type, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS job_type FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(job_type, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
c AS (SELECT job_type, skill, count(*) AS postings FROM grp JOIN posting_skills USING (job_link) GROUP BY job_type, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY job_type ORDER BY postings DESC, skill) AS rn FROM c)
SELECT job_type, CAST(rn AS INTEGER) AS rank, skill, postings FROM r WHERE rn <= 10)
UNION ALL
SELECT 'company_view', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
cp AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS company FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
totals AS (SELECT company, count(*) AS total_postings FROM cp GROUP BY company),
chosen AS (SELECT * FROM totals ORDER BY total_postings DESC, company LIMIT 10),
c AS (SELECT company, skill, count(*) AS postings FROM cp JOIN posting_skills USING (job_link)
      WHERE company IN (SELECT company FROM chosen) GROUP BY company, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY postings DESC, skill) AS rn FROM c)
SELECT ch.company, ch.total_postings, CAST(r.rn AS INTEGER) AS rank, r.skill, r.postings
FROM chosen ch LEFT JOIN (SELECT * FROM r WHERE rn <= 10) r ON ch.company = r.company)
UNION ALL
SELECT 'skill_share_by_country', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
countries AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS country FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
tot AS (SELECT country, count(*) AS country_postings FROM countries GROUP BY country),
c AS (SELECT country, skill, count(*) AS postings FROM countries JOIN posting_skills USING (job_link) GROUP BY country, skill)
SELECT c.country, c.skill, c.postings, tot.country_postings, c.postings / tot.country_postings AS share
FROM c JOIN tot USING (country))
UNION ALL
SELECT 'skill_monthly_trend', count(*) FROM (WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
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
months AS (SELECT DISTINCT job_link, strftime(first_seen, '%Y-%m') AS month FROM dates),
tot AS (SELECT month, count(*) AS month_postings FROM months GROUP BY month),
c AS (SELECT month, skill, count(*) AS postings FROM months JOIN posting_skills USING (job_link) GROUP BY month, skill)
SELECT c.month, c.skill, c.postings, tot.month_postings FROM c JOIN tot USING (month))
