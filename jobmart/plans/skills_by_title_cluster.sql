-- Expected result of skills_by_title_cluster: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
cores AS (
  SELECT job_link, title,
         regexp_replace(title, '\s+-\s+.*$|\s*[(|].*$', '') AS cut
  FROM (SELECT job_link, lower(trim(regexp_replace(job_title, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS title FROM job_postings WHERE job_link <> '')
  WHERE title <> ''
),
cores2 AS (
  SELECT job_link, title,
         CASE WHEN regexp_extract(cut, '^([^,]*),\s*(.*)$', 1) IN ('manager', 'director', 'supervisor', 'head', 'lead', 'senior', 'junior', 'staff') AND regexp_extract(cut, '^([^,]*),\s*(.*)$', 2) <> ''
              THEN regexp_extract(cut, '^([^,]*),\s*(.*)$', 2) ELSE cut END AS ranked
  FROM cores
),
cores3 AS (
  SELECT job_link, title,
         list_filter(regexp_split_to_array(regexp_replace(ranked, '\s*[,/].*$', ''), '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
                     lambda w: w NOT IN ('senior', 'sr', 'junior', 'jr', 'lead', 'principal', 'staff', 'chief', 'head', 'trainee', 'intern', 'entry', 'level', 'mid', 'i', 'ii', 'iii', 'iv', '1', '2', '3') AND w <> '') AS words
  FROM cores2
),
clusters AS (
  SELECT job_link, title,
         CASE WHEN array_to_string(CASE WHEN words[1] = 'of' THEN words[2:] ELSE words END, ' ') <> ''
              THEN array_to_string(CASE WHEN words[1] = 'of' THEN words[2:] ELSE words END, ' ') ELSE title END AS cluster
  FROM cores3
),
cp AS (SELECT DISTINCT job_link, cluster FROM clusters),
c AS (SELECT cluster, skill, count(*) AS postings FROM cp JOIN posting_skills USING (job_link) GROUP BY cluster, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY postings DESC, skill) AS rn FROM c)
SELECT cluster, CAST(rn AS INTEGER) AS rank, skill, postings FROM r WHERE rn <= 10
