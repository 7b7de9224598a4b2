-- Records delivered in a feed month after their (UTC) capture month.
SELECT id, capturedAt, feedMonth, capture_month, months_late FROM (
    SELECT id, capturedAt, feedMonth, strftime(timezone('UTC', capturedAt), '%Y-%m') AS capture_month,
           CAST(CASE WHEN regexp_full_match(feedMonth, '[0-9]{4}-[0-9]{2}') THEN (TRY_CAST(substr(feedMonth, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(feedMonth, 6, 2) AS INTEGER) - 1) - (year(timezone('UTC', capturedAt)) * 12 + month(timezone('UTC', capturedAt)) - 1) END AS INTEGER) AS months_late
    FROM postings
) WHERE months_late > 0
