-- Expected result of reposted_jobs: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH r AS (
  SELECT job_link, lower(trim(regexp_replace(company, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS company, lower(trim(regexp_replace(job_title, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS title, lower(trim(regexp_replace(job_location, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS location,
         CASE WHEN regexp_matches(substr(first_seen, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(first_seen, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM job_postings WHERE job_link <> ''
)
SELECT company, title, location, count(DISTINCT job_link) AS links, min(day) AS first_day, max(day) AS last_day
FROM r WHERE company <> '' AND title <> '' AND location <> ''
GROUP BY 1, 2, 3 HAVING count(DISTINCT job_link) >= 2
