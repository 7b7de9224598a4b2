-- Concentration of each term per state relative to the country.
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
r AS (SELECT doc, CASE WHEN upper(trim(jobLocation.address.addressRegion, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(jobLocation.address.addressRegion, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS region FROM docs),
rt AS (SELECT region, count(*) AS region_total FROM r WHERE region IS NOT NULL GROUP BY region),
c AS (SELECT region, term, count(*) AS postings FROM ment JOIN r USING (doc) WHERE region IS NOT NULL GROUP BY region, term),
tt AS (SELECT term, sum(postings) AS term_total FROM c GROUP BY term)
SELECT c.region, c.term, c.postings, rt.region_total,
       (c.postings::DOUBLE / rt.region_total) / (tt.term_total::DOUBLE / (SELECT sum(region_total) FROM rt)) AS quotient
FROM c JOIN rt USING (region) JOIN tt USING (term)
