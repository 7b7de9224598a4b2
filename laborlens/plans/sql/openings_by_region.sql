-- Openings of computing postings per state, each id once at its latest capture.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturedAt DESC, feedMonth DESC) AS rn FROM postings
    ) WHERE rn = 1
)
SELECT region, count(*) AS postings, coalesce(sum(numberOfOpenings), 0)::BIGINT AS openings,
       count(*) FILTER (WHERE numberOfOpenings IS NULL) AS unknown
FROM (SELECT *, CASE WHEN upper(trim(jobLocation.address.addressRegion, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(jobLocation.address.addressRegion, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS region FROM latest WHERE contains(coalesce(array_to_string(list_filter(occupationalCategory, lambda x: x IS NOT NULL), ' '), ''), '15-11')) GROUP BY region
