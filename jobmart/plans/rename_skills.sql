-- Expected result of rename_skills: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT job_link, job_skills AS skills_list FROM job_skills
