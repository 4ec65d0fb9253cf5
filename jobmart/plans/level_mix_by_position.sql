-- Expected result of level_mix_by_position: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH p AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS search_position, NULLIF(regexp_replace(job_level, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS job_level FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL AND NULLIF(regexp_replace(job_level, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
c AS (SELECT search_position, job_level, count(*) AS postings FROM p GROUP BY 1, 2),
t AS (SELECT search_position, count(DISTINCT job_link) AS leveled_postings FROM p GROUP BY 1)
SELECT c.search_position, c.job_level, c.postings, t.leveled_postings, c.postings / t.leveled_postings AS share FROM c JOIN t USING (search_position)
