-- Expected result of orc_array_roundtrip: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH skills_dim AS (
  SELECT NULLIF(job_link, '') AS job_link, CASE WHEN job_skills <> '' THEN string_split(job_skills, ',') END AS skills_list
  FROM job_skills
)
SELECT * FROM skills_dim
