-- Expected result of time_to_fill: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
countries AS (
  SELECT DISTINCT job_link, regexp_replace(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS country
  FROM job_postings WHERE job_link <> '' AND regexp_replace(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') <> ''
),
checks AS (
  SELECT job_link, lower(regexp_replace(regexp_replace(page_state, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '')) AS state, CASE WHEN regexp_matches(substr(checked_on, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(checked_on, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM posting_checks WHERE job_link <> ''
),
opened AS (SELECT job_link, max(day) AS last_open_day FROM checks WHERE state = 'open' GROUP BY job_link),
first AS (SELECT job_link, min(CASE WHEN regexp_matches(substr(first_seen, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(first_seen, 1, 10), '%Y-%m-%d') AS DATE) END) AS first_day FROM job_postings WHERE job_link <> '' GROUP BY job_link),
lifetimes AS (
  SELECT f.job_link, any_value(first_day) AS first_day, any_value(last_open_day) AS last_open_day,
         min(day) FILTER (WHERE state = 'closed' AND (last_open_day IS NULL OR day > last_open_day)) AS closed_day,
         CAST(coalesce(closed_day, any_value(last_open_day)) - any_value(first_day) AS INTEGER) AS days_open
  FROM first f JOIN checks c ON f.job_link = c.job_link LEFT JOIN opened o ON f.job_link = o.job_link
  WHERE state IN ('open', 'closed') AND day IS NOT NULL
  GROUP BY f.job_link
),
held AS (
  SELECT 'country' AS dimension, country AS value, job_link FROM countries
  UNION ALL SELECT 'skill', skill, job_link FROM posting_skills
),
lived AS (SELECT dimension, value, days_open, closed_day FROM held JOIN lifetimes USING (job_link) WHERE days_open >= 0),
days AS (SELECT DISTINCT dimension, value, days_open AS d FROM lived),
hazards AS (
  SELECT d.dimension, d.value, d.d, 1 - count(*) FILTER (WHERE days_open = d AND closed_day IS NOT NULL) / count(*) AS stays
  FROM days d JOIN lived l ON d.dimension = l.dimension AND d.value = l.value AND l.days_open >= d.d
  GROUP BY d.dimension, d.value, d.d
),
survival AS (
  SELECT dimension, value, d, product(stays) OVER (PARTITION BY dimension, value ORDER BY d) AS share FROM hazards
),
medians AS (SELECT dimension, value, min(d) AS median_days FROM survival WHERE share <= 0.5 + 1e-9 GROUP BY dimension, value),
totals AS (SELECT dimension, value, count(*) AS postings, count(closed_day) AS closed FROM lived GROUP BY dimension, value)
SELECT dimension, value, postings, closed, median_days FROM totals LEFT JOIN medians USING (dimension, value)
