-- Latest capture of each posting id, with versions and first capture.
SELECT p.* EXCLUDE (rn), v.versions, v.first_captured
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturedAt DESC, feedMonth DESC) AS rn FROM postings
) p
JOIN (SELECT id, count(*) AS versions, min(capturedAt) AS first_captured FROM postings GROUP BY id) v ON p.id = v.id
WHERE p.rn = 1
