-- The five terms each employer's documents mention most.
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
c AS (
    SELECT employer, term, count(*) AS postings
    FROM ment JOIN (SELECT doc, CASE WHEN lower(trim(hiringOrganization.name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN lower(trim(hiringOrganization.name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS employer FROM docs) USING (doc)
    WHERE employer IS NOT NULL GROUP BY employer, term
)
SELECT employer, rank, term, postings FROM (
    SELECT employer, CAST(row_number() OVER (PARTITION BY employer ORDER BY postings DESC, term) AS INTEGER) AS rank, term, postings FROM c
) WHERE rank <= 5
