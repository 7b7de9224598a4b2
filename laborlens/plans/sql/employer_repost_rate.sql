-- Per employer, the rows that repeat an earlier posting by id or by url.
WITH rows_ AS (
    SELECT nullif(lower(regexp_replace(hiringOrganization.name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), '') AS employer,
           EXISTS (SELECT 1 FROM postings q WHERE q.id = p.id AND q.capturedAt < p.capturedAt) AS recapture,
           EXISTS (SELECT 1 FROM postings q WHERE q.url = p.url AND q.id <> p.id AND q.capturedAt < p.capturedAt) AS repost
    FROM postings p
)
SELECT employer, count(*) AS rows, count(*) FILTER (recapture) AS recaptures, count(*) FILTER (repost) AS reposts,
       count(*) FILTER (recapture OR repost) / count(*) AS repost_rate
FROM rows_ GROUP BY employer
