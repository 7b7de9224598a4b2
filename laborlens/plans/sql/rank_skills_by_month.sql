-- Per-token TF-IDF skill ranking within each feed month.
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
gdocs AS (
    SELECT doc, feedMonth AS feedMonth FROM docs 
),
tf AS (SELECT g.feedMonth, o.doc, o.token, count(*) AS tf FROM occ o JOIN gdocs g USING (doc) GROUP BY ALL),
df AS (SELECT feedMonth, token, count(*) AS df FROM tf GROUP BY ALL),
n AS (SELECT feedMonth, count(*) AS n FROM gdocs GROUP BY ALL),
scored AS (
    SELECT tf.feedMonth, translate(tf.token, '(,:;.)', '') AS term,
           sum(tf.tf * tf.tf * ln((n.n + 1)::DOUBLE / (df.df + 1)::DOUBLE)) / sum(tf.tf) AS score
    FROM tf JOIN df ON tf.feedMonth IS NOT DISTINCT FROM df.feedMonth AND tf.token = df.token
            JOIN n ON tf.feedMonth IS NOT DISTINCT FROM n.feedMonth
    WHERE translate(tf.token, '(,:;.)', '') IN (SELECT term FROM skill_terms)
    GROUP BY ALL
)
SELECT feedMonth, term, score, CAST(row_number() OVER (PARTITION BY feedMonth ORDER BY round(score, 9), term) AS INTEGER) AS rank
FROM scored
