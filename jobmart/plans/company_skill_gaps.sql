-- Expected result of company_skill_gaps: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
held AS (
  SELECT DISTINCT job_link, regexp_replace(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS company, regexp_replace(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS position
  FROM job_postings WHERE job_link <> '' AND regexp_replace(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') <> '' AND regexp_replace(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') <> ''
),
employers AS (
  SELECT regexp_replace(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS company FROM job_postings WHERE job_link <> '' AND regexp_replace(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') <> ''
  GROUP BY 1 HAVING count(DISTINCT job_link) >= 50
),
everyone AS (SELECT DISTINCT job_link, position FROM held),
own AS (SELECT company, position, count(*) AS n FROM held JOIN employers USING (company) GROUP BY ALL),
sizes AS (SELECT position, count(*) AS n_all FROM everyone GROUP BY position),
places AS (SELECT * FROM own JOIN sizes USING (position) WHERE n_all > n),
own_skills AS (SELECT company, position, skill, count(*) AS own_with FROM held JOIN posting_skills USING (job_link) GROUP BY ALL),
all_skills AS (SELECT position, skill, count(*) AS all_with FROM everyone JOIN posting_skills USING (job_link) GROUP BY ALL),
totals AS (SELECT company, sum(n) AS total FROM places GROUP BY company),
shares AS (
  SELECT company, skill, sum(coalesce(own_with, 0)) / any_value(total) AS own_share,
         sum(n * (all_with - coalesce(own_with, 0)) / (n_all - n)) / any_value(total) AS peer_share
  FROM places JOIN all_skills USING (position) JOIN totals USING (company) LEFT JOIN own_skills USING (company, position, skill)
  GROUP BY company, skill
)
SELECT company, skill, own_share, peer_share FROM shares WHERE peer_share >= 0.05 AND own_share <= peer_share / 2
