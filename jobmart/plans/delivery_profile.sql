-- Expected result of delivery_profile: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH cells AS (
  UNPIVOT (SELECT 'job_postings' AS delivery, * FROM job_postings UNION ALL BY NAME SELECT 'posting_updates' AS delivery, * FROM posting_updates)
  ON COLUMNS(* EXCLUDE delivery) INTO NAME column_name VALUE value
),
sizes AS (SELECT 'job_postings' AS delivery, count(*) AS rows FROM job_postings UNION ALL SELECT 'posting_updates', count(*) FROM posting_updates),
ranked AS (
  SELECT delivery, column_name, value, count(*) AS n,
         row_number() OVER (PARTITION BY delivery, column_name ORDER BY count(*) DESC, value) AS place
  FROM cells GROUP BY delivery, column_name, value
)
SELECT delivery, column_name, any_value(rows) AS rows, any_value(rows) - sum(n) AS nulls,
       coalesce(sum(n) FILTER (WHERE regexp_replace(regexp_replace(value, '^[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = ''), 0) AS blanks,
       count(*) AS distinct_values, max(length(value)) AS max_length,
       max(value) FILTER (WHERE place = 1) AS top_value, max(n) FILTER (WHERE place = 1) AS top_rows
FROM ranked JOIN sizes USING (delivery) GROUP BY delivery, column_name
