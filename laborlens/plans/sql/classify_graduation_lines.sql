-- Family slice of every completions line and whether the supply count takes it.
WITH grad AS (
    SELECT value, string_split(value, ',') AS f FROM graduation_lines
)
SELECT value, CASE WHEN length(f[2]) >= 3 THEN substr(f[2], 2, 2) END AS family, coalesce(CASE WHEN length(f[2]) >= 3 THEN substr(f[2], 2, 2) END = '11', false) AS counted FROM grad
