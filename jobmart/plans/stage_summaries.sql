-- Expected result of stage_summaries: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT NULLIF(job_link, '') AS job_link, NULLIF(job_summary, '') AS job_summary FROM job_summaries
