-- Top three terms per normalized title among roles with at least 20 documents.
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
r AS (SELECT doc, lower(trim(regexp_replace(title, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS role FROM docs WHERE title IS NOT NULL),
big AS (SELECT role FROM r GROUP BY role HAVING count(*) >= 20),
c AS (SELECT role, term, count(*) AS postings FROM ment JOIN r USING (doc) WHERE role IN (SELECT role FROM big) GROUP BY role, term)
SELECT role, rank, term, postings FROM (
    SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY postings DESC, term) AS INTEGER) AS rank, term, postings FROM c
) WHERE rank <= 3
