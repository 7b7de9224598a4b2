-- The 20 computing postings most similar to a profile by the cosine of TF-IDF vectors.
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
cells AS (
    SELECT doc, id, term, count(*) AS n
    FROM (SELECT doc, id, translate(unnest(tokens), '(,:;.)', '') AS term FROM toks) WHERE term <> '' GROUP BY doc, id, term
),
idfs AS (
    SELECT term, ln(((SELECT count(*) FROM docs) + 1)::DOUBLE / (count(*) + 1)::DOUBLE) AS idf FROM cells GROUP BY term
),
profile AS (SELECT term, idf FROM idfs WHERE term IN ('java', 'sql', 'python', 'linux')),
scored AS (
    SELECT id, sum(n * idfs.idf * coalesce(profile.idf, 0)) AS dot, sqrt(sum((n * idfs.idf) ** 2)) AS length
    FROM cells JOIN idfs USING (term) LEFT JOIN profile USING (term) GROUP BY doc, id
),
best AS (
    SELECT id, max(round(dot / (length * (SELECT sqrt(sum(idf * idf)) FROM profile)), 9)) AS similarity
    FROM scored WHERE dot > 0 GROUP BY id
)
SELECT (row_number() OVER (ORDER BY similarity DESC, id))::INT AS rank, id, similarity
FROM best WHERE similarity > 0 ORDER BY rank LIMIT 20
