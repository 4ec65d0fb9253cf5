-- Expected result of explode_skills: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT job_link, unnest(string_split(job_skills, ',')) AS skills_list FROM job_skills WHERE job_skills <> ''
