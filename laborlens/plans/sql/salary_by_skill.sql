-- Count, mean and lower median annual pay of documents per term.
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
)
SELECT m.term, count(*) AS postings, avg(a.annual) AS mean_annual, quantile_disc(a.annual, 0.5) AS median_annual
FROM ment m JOIN (SELECT doc, CASE WHEN upper(trim(salaryCurrency, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'USD' AND baseSalary.minValue > 0 THEN
        baseSalary.minValue * CASE upper(trim(baseSalary.unitText, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
            WHEN 'YEAR' THEN 1.0 WHEN 'MONTH' THEN 12.0 WHEN 'WEEK' THEN 52.0
            WHEN 'HOUR' THEN 2080.0 WHEN 'HOURLY' THEN 2080.0 END::DOUBLE END AS annual FROM docs) a USING (doc)
WHERE a.annual IS NOT NULL GROUP BY m.term
