-- Least-squares trend of each term's monthly share (months without mentions count as 0).
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, *,
           coalesce(array_to_string(list_filter(skills, lambda x: x IS NOT NULL), ' '), '') AS sentence
    FROM postings
    WHERE contains(coalesce(array_to_string(list_filter(occupationalCategory, lambda x: x IS NOT NULL), ' '), ''), '15-11') AND len(skills) > 0
),
toks AS (
    SELECT *,
           CASE WHEN sentence = '' THEN ['']
                WHEN regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split_regex(regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
           END AS tokens
    FROM docs
),
occ AS (
    SELECT doc, unnest(range(0, len(tokens))) AS pos, unnest(tokens) AS token FROM toks
),
ment AS (
    SELECT DISTINCT doc, translate(token, '(,:;.)', '') AS term FROM occ
    WHERE translate(token, '(,:;.)', '') IN (SELECT term FROM skill_terms)
),
months AS (
    SELECT feedMonth, count(*) AS total,
           (TRY_CAST(substr(feedMonth, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(feedMonth, 6, 2) AS INTEGER) - 1) - min((TRY_CAST(substr(feedMonth, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(feedMonth, 6, 2) AS INTEGER) - 1)) OVER () AS x,
           max((TRY_CAST(substr(feedMonth, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(feedMonth, 6, 2) AS INTEGER) - 1)) OVER () - min((TRY_CAST(substr(feedMonth, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(feedMonth, 6, 2) AS INTEGER) - 1)) OVER () AS last_x
    FROM docs GROUP BY feedMonth
),
c AS (SELECT d.feedMonth, m.term, count(*) AS postings FROM ment m JOIN docs d USING (doc) GROUP BY d.feedMonth, m.term),
grid AS (
    SELECT t.term, mo.feedMonth, mo.x::DOUBLE AS x, mo.last_x, coalesce(c.postings, 0)::DOUBLE / mo.total AS share
    FROM (SELECT DISTINCT term FROM c) t CROSS JOIN months mo LEFT JOIN c ON c.term = t.term AND c.feedMonth = mo.feedMonth
)
SELECT term, CASE WHEN count(*) > 1 THEN regr_slope(share, x) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(share, x) ELSE avg(share) END AS intercept,
       CAST(count(*) AS INTEGER) AS months,
       max(CASE WHEN x = last_x THEN share END) AS latest_share
FROM grid GROUP BY term
