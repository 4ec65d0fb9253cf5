-- Expected result of new_postings_in_delivery: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT job_link, count(*) AS rows, min(CASE WHEN regexp_matches(substr(first_seen, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(first_seen, 1, 10), '%Y-%m-%d') AS DATE) END) AS first_day
FROM posting_updates u WHERE job_link <> '' AND NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.job_link = u.job_link)
GROUP BY job_link
