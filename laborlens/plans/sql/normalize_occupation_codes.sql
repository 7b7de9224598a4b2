-- Occupation code elements normalized to NN-NNNN.NN.
SELECT id, raw, code, CASE WHEN code IS NOT NULL THEN substr(code, 1, 2) END AS major_group,
       coalesce(starts_with(code, '15-11'), false) AS computing
FROM (
    SELECT id, raw,
           CASE WHEN regexp_full_match(trim(raw, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{2}-[0-9]{4}(\.[0-9]{2})?')
                THEN CASE WHEN length(trim(raw, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 7 THEN trim(raw, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) || '.00' ELSE trim(raw, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END END AS code
    FROM (SELECT id, unnest(occupationalCategory) AS raw FROM postings)
)
