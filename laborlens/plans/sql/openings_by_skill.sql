-- Openings of the latest capture of each computing posting id, per term.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturedAt DESC, feedMonth DESC) AS rn FROM postings
    ) WHERE rn = 1
),
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, *,
           coalesce(array_to_string(list_filter(skills, lambda x: x IS NOT NULL), ' '), '') AS sentence
    FROM latest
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
)
SELECT m.term, count(*) AS postings, coalesce(sum(d.numberOfOpenings), 0)::BIGINT AS openings,
       count(*) FILTER (WHERE d.numberOfOpenings IS NULL) AS unknown
FROM ment m JOIN docs d USING (doc) GROUP BY m.term
