-- Dictionary-term weights of documents from 2018-01 on, with IDF fitted on earlier documents.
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
train AS (SELECT doc FROM docs WHERE feedMonth < '2018-01'),
n AS (SELECT count(*) AS n FROM train),
df AS (SELECT token, count(DISTINCT doc) AS df FROM occ WHERE doc IN (SELECT doc FROM train) GROUP BY token)
SELECT d.id, d.feedMonth, translate(o.token, '(,:;.)', '') AS term,
       sum(ln((n.n + 1)::DOUBLE / (coalesce(df.df, 0) + 1)::DOUBLE)) AS weight
FROM occ o JOIN docs d USING (doc) CROSS JOIN n LEFT JOIN df USING (token)
WHERE d.feedMonth >= '2018-01' AND translate(o.token, '(,:;.)', '') IN (SELECT term FROM skill_terms)
GROUP BY d.doc, d.id, d.feedMonth, translate(o.token, '(,:;.)', '')
