-- Latest row of each id once every record has arrived.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturedAt DESC, feedMonth DESC) AS rn FROM postings
) WHERE rn = 1
