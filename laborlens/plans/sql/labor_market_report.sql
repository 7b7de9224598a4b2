-- The four projected supply and demand figures.
WITH grad AS (
    SELECT value, string_split(value, ',') AS f FROM graduation_lines
),
emp AS (
    SELECT value, f, f[1] AS industry, f[3] AS education,
           CASE WHEN regexp_full_match(replace(f[4], ',', ''), '[+-]?[0-9]+')
                 AND TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) AS INTEGER) END AS employment
    FROM (SELECT value, string_split(value, chr(9)) AS f FROM employment_lines)
),
bases AS (
    SELECT 'graduates' AS source, (SELECT count(*) FILTER (WHERE CASE WHEN length(f[2]) >= 3 THEN substr(f[2], 2, 2) END = '11') FROM grad)::BIGINT AS base, 0.224::DOUBLE AS g
    UNION ALL
    SELECT 'jobs', (SELECT coalesce(sum(CASE WHEN industry IN ('511200', '541500') AND education IS NOT NULL AND education NOT IN ('Doctoral or professional degree', 'Master''s Degree')
                 AND employment IS NOT NULL THEN employment ELSE 0 END), 0) FROM emp)::BIGINT, 0.0778::DOUBLE
),
proj AS (
    SELECT source, base, base::DOUBLE + base::DOUBLE * g AS projected FROM bases
)
SELECT metric, value FROM (
    SELECT 1 AS i, 'Projected CS Grads 2018' AS metric, projected AS value FROM proj WHERE source = 'graduates'
    UNION ALL SELECT 2, 'Projected CS Job Count', projected FROM proj WHERE source = 'jobs'
    UNION ALL SELECT 3, 'Projected Job Openings (All Levels)', projected * 0.041::DOUBLE FROM proj WHERE source = 'jobs'
    UNION ALL SELECT 4, 'Projected Entry-Level Job Openings', (projected * 0.041::DOUBLE) * 0.2::DOUBLE FROM proj WHERE source = 'jobs'
) ORDER BY i
