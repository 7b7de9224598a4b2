-- Rows, distinct ids and employers by state, occupation group and month, with every subtotal.
SELECT array_to_string(list_filter([CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(major_group) = 0 THEN 'major_group' END,
                                    CASE WHEN grouping(feedMonth) = 0 THEN 'feedMonth' END], lambda x: x IS NOT NULL), ',') AS grouped_by,
       region, major_group, feedMonth, count(*) AS "rows", count(DISTINCT id) AS distinct_ids, count(DISTINCT employer) AS employers
FROM (
    SELECT id, feedMonth, CASE WHEN upper(trim(jobLocation.address.addressRegion, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(jobLocation.address.addressRegion, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS region, CASE WHEN lower(trim(hiringOrganization.name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN lower(trim(hiringOrganization.name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS employer,
           substr(trim(list_filter(occupationalCategory, lambda x: x IS NOT NULL)[1], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 2) AS major_group
    FROM postings
) GROUP BY CUBE (region, major_group, feedMonth)
