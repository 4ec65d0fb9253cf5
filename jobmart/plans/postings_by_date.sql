-- Expected result of postings_by_date: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH dates AS (
  SELECT DISTINCT job_link, CASE WHEN regexp_matches(substr(first_seen, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(first_seen, 1, 10), '%Y-%m-%d') AS DATE) END AS first_seen FROM job_postings
  WHERE job_link <> '' AND CASE WHEN regexp_matches(substr(first_seen, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(first_seen, 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL
),
c AS (SELECT first_seen, count(*) AS postings FROM dates GROUP BY first_seen)
SELECT first_seen, postings, CAST(year(first_seen) AS INTEGER) AS year, CAST(month(first_seen) AS INTEGER) AS month,
       CAST(day(first_seen) AS INTEGER) AS day, CAST(dayofweek(first_seen) + 1 AS INTEGER) AS day_of_week,
       monthname(first_seen) AS month_name
FROM c
