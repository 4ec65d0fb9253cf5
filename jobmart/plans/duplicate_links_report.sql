-- Expected result of duplicate_links_report: DuckDB SQL over the raw delivery tables, used as a test oracle.
SELECT job_link, count(*) AS rows,
       count(DISTINCT (job_link, last_processed_time, got_summary, got_ner, is_being_worked, job_title, company, job_location,
                       first_seen, search_city, search_country, search_position, job_level, job_type)) AS distinct_rows,
       count(DISTINCT last_processed_time) + max(CASE WHEN last_processed_time IS NULL THEN 1 ELSE 0 END) AS versions
FROM job_postings WHERE job_link <> '' GROUP BY job_link HAVING count(*) >= 2
