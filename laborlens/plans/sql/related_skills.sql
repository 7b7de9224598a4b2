-- Five most similar terms (cosine of posting sets) for each term.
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
tot AS (SELECT term, count(*) AS postings FROM ment GROUP BY term),
pairs AS (
    SELECT a.term AS term_a, b.term AS term_b, count(*) AS together
    FROM ment a JOIN ment b ON a.doc = b.doc AND a.term < b.term GROUP BY a.term, b.term
),
sim AS (
    SELECT term_a AS term, term_b AS related, together FROM pairs
    UNION ALL SELECT term_b, term_a, together FROM pairs
),
s AS (
    SELECT s.term, s.related, s.together / sqrt(ta.postings::DOUBLE * tb.postings) AS similarity
    FROM sim s JOIN tot ta ON ta.term = s.term JOIN tot tb ON tb.term = s.related
)
SELECT term, rank, related, similarity FROM (
    SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY similarity DESC, related) AS INTEGER) AS rank, related, similarity
    FROM s WHERE similarity > 0
) WHERE rank <= 5
