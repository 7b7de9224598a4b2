-- Rows, distinct ids, computing documents, late rows and repeats per feed month.
WITH g AS (SELECT *, count(*) AS n FROM postings GROUP BY ALL)
SELECT feedMonth, sum(n)::BIGINT AS "rows", count(DISTINCT id) AS distinct_ids,
       sum(CASE WHEN contains(coalesce(array_to_string(list_filter(occupationalCategory, lambda x: x IS NOT NULL), ' '), ''), '15-11') AND len(skills) > 0 THEN n ELSE 0 END)::BIGINT AS computing,
       sum(CASE WHEN regexp_full_match(feedMonth, '[0-9]{4}-[0-9]{2}') AND (TRY_CAST(substr(feedMonth, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(feedMonth, 6, 2) AS INTEGER) - 1) > (year(timezone('UTC', capturedAt)) * 12 + month(timezone('UTC', capturedAt)) - 1) THEN n ELSE 0 END)::BIGINT AS late,
       (sum(n) - count(*))::BIGINT AS repeats
FROM g GROUP BY feedMonth
