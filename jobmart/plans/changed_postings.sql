-- Expected result of changed_postings: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH b AS (
  SELECT job_link, last_processed_time, got_summary, got_ner, is_being_worked, job_title, company, job_location, first_seen, search_city, search_country, search_position, job_level, job_type, t FROM (
    SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY t DESC NULLS LAST, job_link DESC NULLS LAST, last_processed_time DESC NULLS LAST, got_summary DESC NULLS LAST, got_ner DESC NULLS LAST, is_being_worked DESC NULLS LAST, job_title DESC NULLS LAST, company DESC NULLS LAST, job_location DESC NULLS LAST, first_seen DESC NULLS LAST, search_city DESC NULLS LAST, search_country DESC NULLS LAST, search_position DESC NULLS LAST, job_level DESC NULLS LAST, job_type DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_matches(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$') AND CAST(try_strptime(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 1), '%Y-%m-%d') AS DATE) IS NOT NULL AND CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 2) AS INT) < 24 AND CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 3) AS INT) < 60 AND CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 4) AS INT) < 60 AND CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 8) = '' THEN 0 ELSE CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 8) AS BIGINT) END < 60 THEN CAST(CAST(try_strptime(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 1), '%Y-%m-%d') AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000000000 + ((CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 2) AS BIGINT) * 3600 + CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 3) AS BIGINT) * 60 + CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 4) AS BIGINT)) - CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 6) = '-' THEN -1 ELSE 1 END * (CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 7) = '' THEN 0 ELSE CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 7) AS BIGINT) END * 3600 + CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 8) = '' THEN 0 ELSE CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 8) AS BIGINT) END * 60)) * 1000000000 + CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 5) = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 5), 2, 9), 9, '0') AS BIGINT) END ELSE CASE WHEN regexp_matches(last_processed_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(last_processed_time, '%Y-%m-%d') AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000000000 END END AS t FROM job_postings WHERE job_link <> '')
  ) WHERE rn = 1
),
u AS (
  SELECT job_link, last_processed_time, got_summary, got_ner, is_being_worked, job_title, company, job_location, first_seen, search_city, search_country, search_position, job_level, job_type, t FROM (
    SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY t DESC NULLS LAST, job_link DESC NULLS LAST, last_processed_time DESC NULLS LAST, got_summary DESC NULLS LAST, got_ner DESC NULLS LAST, is_being_worked DESC NULLS LAST, job_title DESC NULLS LAST, company DESC NULLS LAST, job_location DESC NULLS LAST, first_seen DESC NULLS LAST, search_city DESC NULLS LAST, search_country DESC NULLS LAST, search_position DESC NULLS LAST, job_level DESC NULLS LAST, job_type DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_matches(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$') AND CAST(try_strptime(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 1), '%Y-%m-%d') AS DATE) IS NOT NULL AND CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 2) AS INT) < 24 AND CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 3) AS INT) < 60 AND CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 4) AS INT) < 60 AND CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 8) = '' THEN 0 ELSE CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 8) AS BIGINT) END < 60 THEN CAST(CAST(try_strptime(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 1), '%Y-%m-%d') AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000000000 + ((CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 2) AS BIGINT) * 3600 + CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 3) AS BIGINT) * 60 + CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 4) AS BIGINT)) - CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 6) = '-' THEN -1 ELSE 1 END * (CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 7) = '' THEN 0 ELSE CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 7) AS BIGINT) END * 3600 + CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 8) = '' THEN 0 ELSE CAST(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 8) AS BIGINT) END * 60)) * 1000000000 + CASE WHEN regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 5) = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(?:([+-])([0-9]{2})(?::?([0-9]{2}))?)?$', 5), 2, 9), 9, '0') AS BIGINT) END ELSE CASE WHEN regexp_matches(last_processed_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(last_processed_time, '%Y-%m-%d') AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000000000 END END AS t FROM posting_updates WHERE job_link <> '')
  ) WHERE rn = 1
)
SELECT b.job_link,
       CASE WHEN u.t IS NULL THEN false WHEN b.t IS NULL THEN true ELSE u.t > b.t END AS newer,
       list_filter([CASE WHEN b.company IS DISTINCT FROM u.company THEN 'company' END, CASE WHEN b.first_seen IS DISTINCT FROM u.first_seen THEN 'first_seen' END, CASE WHEN b.got_ner IS DISTINCT FROM u.got_ner THEN 'got_ner' END, CASE WHEN b.got_summary IS DISTINCT FROM u.got_summary THEN 'got_summary' END, CASE WHEN b.is_being_worked IS DISTINCT FROM u.is_being_worked THEN 'is_being_worked' END, CASE WHEN b.job_level IS DISTINCT FROM u.job_level THEN 'job_level' END, CASE WHEN b.job_location IS DISTINCT FROM u.job_location THEN 'job_location' END, CASE WHEN b.job_title IS DISTINCT FROM u.job_title THEN 'job_title' END, CASE WHEN b.job_type IS DISTINCT FROM u.job_type THEN 'job_type' END, CASE WHEN b.last_processed_time IS DISTINCT FROM u.last_processed_time THEN 'last_processed_time' END, CASE WHEN b.search_city IS DISTINCT FROM u.search_city THEN 'search_city' END, CASE WHEN b.search_country IS DISTINCT FROM u.search_country THEN 'search_country' END, CASE WHEN b.search_position IS DISTINCT FROM u.search_position THEN 'search_position' END], lambda x: x IS NOT NULL) AS changed_columns
FROM b JOIN u ON b.job_link = u.job_link
