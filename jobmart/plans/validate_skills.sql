-- Expected result of validate_skills: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT job_link, job_skills,
  list_sort(list_filter([
    CASE WHEN coalesce(len(list_filter(string_split(job_skills, ','), lambda t: regexp_replace(t, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')) > 0, false) THEN 'empty_token' END,
    CASE WHEN coalesce(regexp_replace(job_skills, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) THEN 'missing_skills' END,
    CASE WHEN rn > 1 THEN 'repeated_row' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.job_link = s.job_link) THEN 'unknown_link' END
  ], lambda x: x IS NOT NULL)) AS problems
FROM (SELECT *, row_number() OVER (PARTITION BY job_link, job_skills) AS rn FROM job_skills) s
