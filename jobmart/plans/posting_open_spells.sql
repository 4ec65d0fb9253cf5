-- Expected result of posting_open_spells: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH checks AS (
  SELECT job_link, lower(regexp_replace(page_state, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS state,
         CASE WHEN regexp_matches(substr(checked_on, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(checked_on, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM posting_checks WHERE job_link IN (SELECT job_link FROM job_postings WHERE job_link <> '')
),
days AS (
  SELECT job_link, day, bool_or(state = 'open') AS is_open
  FROM checks WHERE state IN ('open', 'closed') AND day IS NOT NULL GROUP BY job_link, day
),
-- Days of one spell have the same distance between their number among all days and among days of their state.
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY day)
            - row_number() OVER (PARTITION BY job_link, is_open ORDER BY day) AS run
  FROM days
)
SELECT job_link, CAST(row_number() OVER (PARTITION BY job_link ORDER BY min(day)) AS INTEGER) AS spell,
       CASE WHEN is_open THEN 'open' ELSE 'closed' END AS page_state, min(day) AS first_day, max(day) AS last_day,
       CAST(count(*) AS INTEGER) AS checked_days
FROM numbered GROUP BY job_link, is_open, run
