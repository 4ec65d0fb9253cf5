-- Expected result of location_dim: DuckDB SQL over the raw delivery tables, used as a test oracle.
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
location_dim AS (
  SELECT default_job_location, city, country, CAST(('0x' || substr(md5(concat_ws('|', coalesce(CAST(length(default_job_location) AS VARCHAR) || ':' || default_job_location, 'N'), coalesce(CAST(length(city) AS VARCHAR) || ':' || city, 'N'), coalesce(CAST(length(country) AS VARCHAR) || ':' || country, 'N'))), 1, 15)) AS BIGINT) AS location_id
  FROM (SELECT DISTINCT default_job_location, city, country FROM staged)
)
SELECT * FROM location_dim
