-- Expected result of scrape_status_report: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH r AS (
  SELECT 'got_summary' AS flag, CASE WHEN lower(regexp_replace(got_summary, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('t', 'true', '1') THEN 'true' WHEN lower(regexp_replace(got_summary, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('f', 'false', '0') THEN 'false' ELSE 'unknown' END AS state, CASE WHEN job_link <> '' THEN job_link END AS link FROM job_postings
  UNION ALL SELECT 'got_ner', CASE WHEN lower(regexp_replace(got_ner, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('t', 'true', '1') THEN 'true' WHEN lower(regexp_replace(got_ner, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('f', 'false', '0') THEN 'false' ELSE 'unknown' END, CASE WHEN job_link <> '' THEN job_link END FROM job_postings
  UNION ALL SELECT 'is_being_worked', CASE WHEN lower(regexp_replace(is_being_worked, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('t', 'true', '1') THEN 'true' WHEN lower(regexp_replace(is_being_worked, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('f', 'false', '0') THEN 'false' ELSE 'unknown' END, CASE WHEN job_link <> '' THEN job_link END FROM job_postings
)
SELECT flag, state, count(*) AS rows, count(DISTINCT link) AS postings FROM r GROUP BY flag, state
