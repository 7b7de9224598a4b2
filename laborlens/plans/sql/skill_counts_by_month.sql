-- Documents of each feed month mentioning each term, and the month's total.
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
mt AS (SELECT feedMonth, count(*) AS month_total FROM docs GROUP BY feedMonth)
SELECT d.feedMonth, m.term, count(*) AS postings, max(mt.month_total) AS month_total,
       count(*)::DOUBLE / max(mt.month_total) AS share
FROM ment m JOIN docs d USING (doc) JOIN mt ON mt.feedMonth = d.feedMonth GROUP BY d.feedMonth, m.term
