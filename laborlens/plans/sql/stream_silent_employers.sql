WITH captures AS (
    SELECT DISTINCT nullif(lower(regexp_replace(hiringOrganization.name, '^\s+|\s+$', '', 'g')), '') AS employer, capturedAt
    FROM postings
), following AS (
    SELECT employer, capturedAt AS last_seen, lead(capturedAt) OVER (PARTITION BY employer ORDER BY capturedAt) AS resumed_at
    FROM captures
)
SELECT employer, last_seen, last_seen + INTERVAL 1440 HOUR AS silent_from, resumed_at
FROM following
WHERE employer IS NOT NULL
  AND coalesce(resumed_at, (SELECT max(capturedAt) FROM postings)) > last_seen + INTERVAL 1440 HOUR
