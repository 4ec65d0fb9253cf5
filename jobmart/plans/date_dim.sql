-- Expected result of date_dim: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH staged AS (
  SELECT NULLIF(job_link, '') AS job_link,
         CASE WHEN regexp_matches(substr(NULLIF(last_processed_time, ''), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(NULLIF(last_processed_time, ''), 1, 10), '%Y-%m-%d') AS DATE) END AS last_processed_date,
         CASE lower(got_summary) WHEN 'true' THEN true WHEN 'false' THEN false END AS got_summary,
         NULLIF(job_title, '') AS job_title, NULLIF(company, '') AS company,
         NULLIF(job_location, '') AS default_job_location,
         CASE WHEN regexp_matches(substr(NULLIF(first_seen, ''), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(NULLIF(first_seen, ''), 1, 10), '%Y-%m-%d') AS DATE) END AS first_seen,
         NULLIF(search_city, '') AS city, NULLIF(search_country, '') AS country,
         NULLIF(search_position, '') AS search_title
  FROM job_postings
),
date_dim AS (
  SELECT first_seen, coalesce(CAST(year(first_seen) * 10000 + month(first_seen) * 100 + day(first_seen) AS BIGINT), -1) AS date_id,
         CAST(year(first_seen) AS INTEGER) AS year, CAST(month(first_seen) AS INTEGER) AS month,
         CAST(day(first_seen) AS INTEGER) AS day, CAST(dayofweek(first_seen) + 1 AS INTEGER) AS day_of_week,
         monthname(first_seen) AS month_name
  FROM (SELECT DISTINCT first_seen FROM staged)
)
SELECT * FROM date_dim
