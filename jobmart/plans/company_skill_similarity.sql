-- Expected result of company_skill_similarity: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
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
large AS (SELECT company FROM cp GROUP BY company HAVING count(*) >= 50),
vec AS (SELECT company, skill, count(*) AS c FROM cp JOIN posting_skills USING (job_link)
        WHERE company IN (SELECT company FROM large) GROUP BY company, skill),
norms AS (SELECT company, CAST(sum(c * c) AS DOUBLE) AS norm FROM vec GROUP BY company),
dots AS (SELECT a.company, b.company AS other_company, CAST(sum(a.c * b.c) AS DOUBLE) AS dot
         FROM vec a JOIN vec b ON a.skill = b.skill AND a.company <> b.company GROUP BY 1, 2),
allp AS (SELECT a.company, b.company AS other_company FROM large a JOIN large b ON a.company <> b.company),
s AS (SELECT p.company, p.other_company, coalesce(sqrt(d.dot * d.dot / nb.norm) / sqrt(na.norm), 0.0) AS similarity
      FROM allp p LEFT JOIN dots d ON d.company = p.company AND d.other_company = p.other_company
      LEFT JOIN norms na ON na.company = p.company LEFT JOIN norms nb ON nb.company = p.other_company),
r AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY similarity DESC, other_company) AS rn FROM s)
SELECT company, CAST(rn AS INTEGER) AS rank, other_company, similarity FROM r WHERE rn <= 5
