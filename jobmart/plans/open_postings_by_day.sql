-- Expected result of open_postings_by_day: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH countries AS (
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
lived AS (SELECT country, first_day, last_open_day, closed_day FROM countries JOIN lifetimes USING (job_link) WHERE days_open >= 0),
events AS (
  SELECT CAST(unnest(generate_series(first_day, coalesce(closed_day - 1, last_open_day), INTERVAL 1 DAY)) AS DATE) AS day,
         country, 1 AS is_open, 0 AS opened, 0 AS closed FROM lived
  UNION ALL SELECT first_day, country, 0, 1, 0 FROM lived
  UNION ALL SELECT closed_day, country, 0, 0, 1 FROM lived WHERE closed_day IS NOT NULL
)
SELECT day, country, sum(is_open) AS open_postings, sum(opened) AS opened, sum(closed) AS closed FROM events GROUP BY day, country
