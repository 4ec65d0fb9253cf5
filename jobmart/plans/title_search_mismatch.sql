-- Expected result of title_search_mismatch: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH r AS (
  SELECT job_link, NULLIF(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS search_position,
         coalesce(contains(lower(regexp_replace(job_title, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), lower(regexp_replace(search_position, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))), false) AS m
  FROM job_postings WHERE job_link <> '' AND NULLIF(regexp_replace(search_position, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
p AS (SELECT search_position, job_link, bool_or(m) AS any_match FROM r GROUP BY 1, 2)
SELECT search_position, count(*) AS postings, count(*) FILTER (WHERE NOT any_match) AS mismatched,
       count(*) FILTER (WHERE NOT any_match) / count(*) AS share
FROM p GROUP BY search_position
