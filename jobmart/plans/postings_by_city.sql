-- Expected result of postings_by_city: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH r AS (
  SELECT NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS country, NULLIF(regexp_replace(search_city, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS city, NULLIF(regexp_replace(company, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS company, CASE WHEN job_link <> '' THEN job_link END AS link
  FROM job_postings WHERE NULLIF(regexp_replace(search_country, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL AND NULLIF(regexp_replace(search_city, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
t AS (SELECT country, city, count(DISTINCT link) AS postings, count(DISTINCT company) AS companies FROM r GROUP BY country, city),
pc AS (SELECT country, city, company, count(DISTINCT link) AS n FROM r WHERE company IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT country, city, company AS top_company FROM
      (SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY n DESC, company) AS rn FROM pc) WHERE rn = 1)
SELECT t.country, t.city, t.postings, t.companies, b.top_company FROM t LEFT JOIN b USING (country, city)
