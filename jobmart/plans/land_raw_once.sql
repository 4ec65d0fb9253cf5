-- Expected result of land_raw_once: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT 'job_postings' AS table_name, count(*) AS rows, true AS landed FROM job_postings
UNION ALL SELECT 'job_skills', count(*), true FROM job_skills
UNION ALL SELECT 'job_summaries', count(*), true FROM job_summaries
