-- Jobs, projected jobs and openings per industry code.
WITH emp AS (
    SELECT value, f, f[1] AS industry, f[3] AS education,
           CASE WHEN regexp_full_match(replace(f[4], ',', ''), '[+-]?[0-9]+')
                 AND TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) AS INTEGER) END AS employment
    FROM (SELECT value, string_split(value, chr(9)) AS f FROM employment_lines)
)
SELECT industry, jobs, projected, projected * 0.041::DOUBLE AS openings,
       (projected * 0.041::DOUBLE) * 0.2::DOUBLE AS entry_openings
FROM (
    SELECT industry, jobs, jobs::DOUBLE + jobs::DOUBLE * 0.0778::DOUBLE AS projected
    FROM (
        SELECT industry,
               sum(CASE WHEN education IS NOT NULL AND education NOT IN ('Doctoral or professional degree', 'Master''s Degree') AND employment IS NOT NULL
                        THEN employment ELSE 0 END)::BIGINT AS jobs
        FROM emp WHERE len(f) >= 4 GROUP BY industry
    )
)
