-- Expected result of distinctive_skills_by_country: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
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
located AS (SELECT DISTINCT job_link FROM countries),
n AS (SELECT count(*) AS n FROM located),
nc AS (SELECT country, count(*) AS n_c FROM countries GROUP BY country),
ns AS (SELECT skill, count(*) AS n_s FROM posting_skills JOIN located USING (job_link) GROUP BY skill),
c AS (SELECT country, skill, count(*) AS postings FROM countries JOIN posting_skills USING (job_link) GROUP BY country, skill),
s AS (SELECT c.country, c.skill, c.postings, (c.postings * n.n) / (nc.n_c * ns.n_s) AS lift
      FROM c JOIN nc USING (country) JOIN ns USING (skill), n WHERE c.postings >= 20),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY lift DESC, skill) AS rn FROM s)
SELECT country, CAST(rn AS INTEGER) AS rank, skill, postings, lift FROM r WHERE rn <= 10
