-- Completions lines per two-character family slice.
WITH grad AS (
    SELECT value, string_split(value, ',') AS f FROM graduation_lines
)
SELECT family, count(*) AS lines FROM (SELECT CASE WHEN length(f[2]) >= 3 THEN substr(f[2], 2, 2) END AS family FROM grad) WHERE family IS NOT NULL GROUP BY family
