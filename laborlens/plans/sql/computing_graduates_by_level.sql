-- Computing completions lines and reported graduates per award level.
WITH grad AS (
    SELECT value, string_split(value, ',') AS f FROM graduation_lines
)
SELECT level, count(*) AS lines, coalesce(sum(awards), 0)::BIGINT AS graduates,
       count(*) FILTER (WHERE awards IS NULL) AS bad_awards
FROM (
    SELECT f[4] AS level,
           CASE WHEN regexp_full_match(trim(f[5], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+') THEN TRY_CAST(trim(f[5], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS awards
    FROM grad WHERE CASE WHEN length(f[2]) >= 3 THEN substr(f[2], 2, 2) END = '11'
) GROUP BY level
