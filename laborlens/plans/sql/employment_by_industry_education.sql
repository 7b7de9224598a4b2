-- Lines, head counts and bad counts per (industry, education), all industries.
WITH emp AS (
    SELECT value, f, f[1] AS industry, f[3] AS education,
           CASE WHEN regexp_full_match(replace(f[4], ',', ''), '[+-]?[0-9]+')
                 AND TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(TRY_CAST(ltrim(replace(f[4], ',', ''), '+') AS HUGEINT) AS INTEGER) END AS employment
    FROM (SELECT value, string_split(value, chr(9)) AS f FROM employment_lines)
)
SELECT industry, education, count(*) AS lines, coalesce(sum(employment), 0)::BIGINT AS jobs,
       count(*) FILTER (WHERE employment IS NULL) AS bad_counts
FROM emp WHERE len(f) >= 4 GROUP BY industry, education
