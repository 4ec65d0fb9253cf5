-- Expected result of summary_search: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
s AS (SELECT job_link, count(*) AS summaries,
             bool_or(coalesce(regexp_matches(lower(regexp_replace(job_summary, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(^|[^\p{L}\p{N}])' || regexp_escape('remote') || '([^\p{L}\p{N}]|$)') AND regexp_matches(lower(regexp_replace(job_summary, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(^|[^\p{L}\p{N}])' || regexp_escape('python') || '([^\p{L}\p{N}]|$)'), false)) AS m
      FROM job_summaries GROUP BY job_link)
SELECT s.job_link, s.summaries FROM s JOIN links USING (job_link) WHERE m
