-- Expected result of top_companies: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH cp AS (
  SELECT DISTINCT job_link, NULLIF(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS company FROM job_postings
  WHERE job_link <> '' AND NULLIF(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
c AS (SELECT company, count(*) AS postings FROM cp GROUP BY company)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company) AS INTEGER) AS rank, company, postings
FROM c ORDER BY postings DESC, company LIMIT 20
