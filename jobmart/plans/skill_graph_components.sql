-- Expected result of skill_graph_components: DuckDB SQL over the raw delivery tables, used as a test oracle.
WITH RECURSIVE links AS (SELECT DISTINCT job_link FROM job_postings WHERE job_link <> ''),
posting_skills AS (
  SELECT DISTINCT s.job_link, lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS skill
  FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS token
        FROM job_skills WHERE job_skills <> '') s
  JOIN links l ON s.job_link = l.job_link
  WHERE lower(trim(regexp_replace(s.token, '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) <> ''
),
sup AS (SELECT skill, count(*) AS n FROM posting_skills GROUP BY skill),
nodes AS (SELECT skill FROM sup WHERE n >= 20),
fp AS (SELECT * FROM posting_skills WHERE skill IN (SELECT skill FROM nodes)),
pairs AS (SELECT a.skill AS src, b.skill AS dst FROM fp a JOIN fp b ON a.job_link = b.job_link AND a.skill < b.skill
          GROUP BY 1, 2 HAVING count(*) >= 20),
edges AS (SELECT src, dst FROM pairs UNION ALL SELECT dst, src FROM pairs),
reach(node, comp) AS (
  SELECT skill, skill FROM nodes
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node
),
comp AS (SELECT node AS skill, min(comp) AS component FROM reach GROUP BY node)
SELECT skill, component, count(*) OVER (PARTITION BY component) AS size FROM comp
