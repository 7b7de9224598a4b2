-- Terms of computing postings that the dictionary lacks, with their shares in computing and other postings.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc,
           contains(array_to_string(list_filter(occupationalCategory, lambda x: x IS NOT NULL), ' '), '15-11') AS computing,
           lower(coalesce(array_to_string(list_filter(skills, lambda x: x IS NOT NULL), ' '), '')) AS text
    FROM postings
    WHERE len(skills) > 0 AND len(list_filter(occupationalCategory, lambda x: x IS NOT NULL)) > 0
),
n AS (SELECT count(*) FILTER (computing) AS c, count(*) FILTER (NOT computing) AS o FROM texts),
terms AS (
    SELECT DISTINCT doc, computing, replace(unnest(string_split_regex(text, '[ \t\n\x0B\f\r\x{A0}(,:;)]')), '.', '') AS term
    FROM texts
),
counts AS (
    SELECT term, count(*) FILTER (computing) AS computing, count(*) FILTER (NOT computing) AS other
    FROM terms WHERE term <> '' AND term NOT IN (SELECT term FROM skill_terms) GROUP BY term
)
SELECT term, computing, other, ((computing + 1) / (c + 1)) / ((other + 1) / (o + 1)) AS ratio
FROM counts CROSS JOIN n WHERE computing > 0 ORDER BY ratio DESC, term
