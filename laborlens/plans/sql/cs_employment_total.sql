-- 64-bit sum of computing head counts, graduate-degree jobs excluded.
WITH emp AS (
    SELECT value, f, f[1] AS industry, f[3] AS education,
           CASE WHEN regexp_full_match(replace(f[4], ',', ''), '[+-]?[0-9]+')
                 AND TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) AS INTEGER) END AS employment
    FROM (SELECT value, string_split(value, chr(9)) AS f FROM employment_lines)
)
SELECT coalesce(sum(CASE WHEN industry IN ('511200', '541500') AND education IS NOT NULL AND education NOT IN ('Doctoral or professional degree', 'Master''s Degree')
                 AND employment IS NOT NULL THEN employment ELSE 0 END), 0)::BIGINT AS jobs FROM emp
