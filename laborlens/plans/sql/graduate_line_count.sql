-- Completions lines of the computing family (one per line, not per graduate).
WITH grad AS (
    SELECT value, string_split(value, ',') AS f FROM graduation_lines
)
SELECT count(*) FILTER (WHERE CASE WHEN length(f[2]) >= 3 THEN substr(f[2], 2, 2) END = '11') AS graduates FROM grad
