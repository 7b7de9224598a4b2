-- Dictionary skills ranked by per-token TF-IDF averaged over occurrences.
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
tf AS (SELECT doc, token, count(*) AS tf FROM occ GROUP BY doc, token),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n AS (SELECT count(*) AS n FROM docs)
SELECT sum(tf.tf * tf.tf * ln((n.n + 1)::DOUBLE / (df.df + 1)::DOUBLE)) / sum(tf.tf) AS score,
       translate(token, '(,:;.)', '') AS term
FROM tf JOIN df USING (token) CROSS JOIN n
WHERE translate(token, '(,:;.)', '') IN (SELECT term FROM skill_terms)
GROUP BY term ORDER BY round(score, 9), term
