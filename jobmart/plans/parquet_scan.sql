-- Expected result of parquet_scan: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT NULLIF(job_link, '') AS job_link, NULLIF(job_skills, '') AS skills_list FROM job_skills
