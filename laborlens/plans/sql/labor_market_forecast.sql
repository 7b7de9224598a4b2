-- Five years ahead of computing graduates, jobs and openings, with growth fitted to past years.
WITH grads AS (
    SELECT year, count(*) FILTER (WHERE CASE WHEN length(f[2]) >= 3 THEN substr(f[2], 2, 2) END = '11') AS n
    FROM (SELECT year, string_split(value, ',') AS f FROM graduation_history) GROUP BY year
),
emp AS (
    SELECT year, f[1] AS industry, f[3] AS education,
           CASE WHEN regexp_full_match(replace(f[4], ',', ''), '[+-]?[0-9]+')
                 AND TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) AS INTEGER) END AS employment
    FROM (SELECT year, string_split(value, chr(9)) AS f FROM employment_history)
),
jobs AS (
    SELECT year, sum(CASE WHEN industry IN ('511200', '541500') AND education NOT IN ('Doctoral or professional degree', 'Master''s Degree')
                          AND employment IS NOT NULL THEN employment ELSE 0 END) AS n
    FROM emp GROUP BY year
),
fitted AS (
    SELECT metric, max(year) AS last, arg_max(n, year) AS n,
           CASE WHEN count(*) FILTER (WHERE n > 0) > 1 THEN exp(regr_slope(CASE WHEN n > 0 THEN ln(n) END, year)) - 1 END AS growth
    FROM (SELECT 'graduates' AS metric, * FROM grads UNION ALL SELECT 'jobs', * FROM jobs) GROUP BY metric
),
ahead AS (SELECT metric, last + k AS year, growth, n * (1 + growth) ** k AS value FROM fitted, range(1, 6) t(k))
SELECT metric, year, growth, value FROM ahead
UNION ALL SELECT 'openings', year, growth, value * 0.041 FROM ahead WHERE metric = 'jobs'
UNION ALL SELECT 'entry_openings', year, growth, value * 0.041 * 0.2 FROM ahead WHERE metric = 'jobs'
