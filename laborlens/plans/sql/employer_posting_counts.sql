-- Rows, distinct ids, computing rows and first/last capture per employer.
SELECT employer, count(*) AS "rows", count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE contains(coalesce(array_to_string(list_filter(occupationalCategory, lambda x: x IS NOT NULL), ' '), ''), '15-11')) AS computing,
       min(capturedAt) AS first_seen, max(capturedAt) AS last_seen
FROM (SELECT *, CASE WHEN lower(trim(hiringOrganization.name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN lower(trim(hiringOrganization.name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS employer FROM postings) GROUP BY employer
