-- Target table after every feed month is applied: the latest row of each id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturedAt DESC, feedMonth DESC) AS rn FROM postings
) WHERE rn = 1
