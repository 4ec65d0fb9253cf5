-- Expected result of top_titles_by_country: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH p AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS country, NULLIF(lower(trim(regexp_replace(job_title, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')), '') AS title FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL AND NULLIF(lower(trim(regexp_replace(job_title, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')), '') IS NOT NULL
),
c AS (SELECT country, title, count(*) AS postings FROM p GROUP BY country, title),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY postings DESC, title) AS rn FROM c)
SELECT country, CAST(rn AS INTEGER) AS rank, title, postings FROM r WHERE rn <= 10
