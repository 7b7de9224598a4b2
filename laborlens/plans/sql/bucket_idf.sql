-- Smoothed IDF of each used hash bucket.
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
tk AS (SELECT DISTINCT token FROM occ),
hb AS (SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS nb FROM tk),
bl AS (
    SELECT token, nb,
           list_transform(range(0, nb), lambda i: ((instr('0123456789ABCDEF', substr(hx, 2 * i + 1, 1)) - 1) * 16
                                                   + instr('0123456789ABCDEF', substr(hx, 2 * i + 2, 1)) - 1)::HUGEINT) AS b
    FROM hb
),
blocks AS (
    SELECT token, nb, list_concat(
        [42::HUGEINT],
        list_transform(range(0, nb // 4), lambda j: b[4 * j + 1] + b[4 * j + 2] * 256 + b[4 * j + 3] * 65536 + b[4 * j + 4] * 16777216),
        list_transform(range(nb // 4 * 4, nb), lambda i: CASE WHEN b[i + 1] >= 128 THEN b[i + 1] + 4294967040 ELSE b[i + 1] END)
    ) AS blocks
    FROM bl
),
mixed AS (SELECT token, nb, list_reduce(blocks, lambda h, k: (((((xor(h, (((((((k * 3432918353) % 4294967296)) * 32768) % 4294967296 + (((k * 3432918353) % 4294967296)) // 131072)) * 461845907) % 4294967296)) * 8192) % 4294967296 + (xor(h, (((((((k * 3432918353) % 4294967296)) * 32768) % 4294967296 + (((k * 3432918353) % 4294967296)) // 131072)) * 461845907) % 4294967296)) // 524288)) * 5 + 3864292196) % 4294967296) AS h FROM blocks),
f1 AS (SELECT token, xor(xor(h, nb::HUGEINT), xor(h, nb::HUGEINT) // 65536) AS h FROM mixed),
f2 AS (SELECT token, (h * 2246822507) % 4294967296 AS h FROM f1),
f3 AS (SELECT token, xor(h, h // 8192) AS h FROM f2),
f4 AS (SELECT token, (h * 3266489909) % 4294967296 AS h FROM f3),
buckets AS (SELECT token, CAST(xor(h, h // 65536) % 64 AS INTEGER) AS bucket FROM f4),
tfb AS (
    SELECT o.doc, b.bucket, count(*) AS tf FROM occ o JOIN buckets b USING (token) GROUP BY o.doc, b.bucket
),
idfb AS (
    SELECT bucket, count(*) AS df, ln(((SELECT count(*) FROM docs) + 1)::DOUBLE / (count(*) + 1)::DOUBLE) AS idf
    FROM tfb GROUP BY bucket
)
SELECT bucket, df, idf FROM idfb
