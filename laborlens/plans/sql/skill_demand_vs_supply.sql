-- Projected graduates of each program family against postings that ask for each skill family.
WITH rows_ AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, id, occupationalCategory AS codes,
           lower(array_to_string(list_filter(skills, lambda x: x IS NOT NULL), ' ')) AS text
    FROM postings
),
leads AS (SELECT occupation_code, unnest(program_families) AS program_family FROM occupation_programs),
led AS (
    SELECT DISTINCT doc, id, program_family
    FROM (SELECT doc, id, regexp_replace(unnest(codes), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS code FROM rows_)
    JOIN leads ON left(code, 7) = occupation_code
    WHERE regexp_full_match(code, '[0-9]{2}-[0-9]{4}([.][0-9]{2})?')
),
asked AS (
    SELECT DISTINCT doc, family AS skill_family
    FROM (SELECT doc, translate(unnest(string_split_regex(text, '[ \t\n\x0B\f\r]')), '(,:;.)', '') AS term FROM rows_)
    JOIN skill_terms USING (term)
),
demand AS (SELECT program_family, skill_family, count(DISTINCT id) AS postings FROM led JOIN asked USING (doc) GROUP BY ALL),
supply AS (
    SELECT substr(string_split(value, ',')[2], 2, 2) AS program_family, count(*) AS graduates
    FROM graduation_lines WHERE length(string_split(value, ',')[2]) >= 3 GROUP BY ALL
),
pairs AS (
    SELECT * FROM (SELECT DISTINCT program_family FROM leads WHERE program_family IS NOT NULL)
    CROSS JOIN (SELECT DISTINCT family AS skill_family FROM skill_terms)
)
SELECT program_family, skill_family, coalesce(graduates, 0) AS graduates,
       coalesce(graduates, 0) * 1.224::DOUBLE AS projected_graduates, coalesce(postings, 0) AS postings,
       coalesce(graduates, 0) * 1.224::DOUBLE / nullif(postings, 0) AS graduates_per_posting
FROM pairs LEFT JOIN supply USING (program_family) LEFT JOIN demand USING (program_family, skill_family)
