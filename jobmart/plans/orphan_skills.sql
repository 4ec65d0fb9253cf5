-- Expected result of orphan_skills: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT job_link, count(*) AS skills_rows FROM job_skills s
WHERE NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.job_link = s.job_link) GROUP BY job_link
