-- Expiry date of every posting, its status and days open.
SELECT id, raw, expires,
       CASE WHEN raw IS NULL OR trim(raw, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'missing' WHEN expires IS NOT NULL THEN 'ok' ELSE 'bad' END AS status,
       CAST(expires - CAST(timezone('UTC', capturedAt) AS DATE) AS INTEGER) AS days_open
FROM (
    SELECT id, dateExpires AS raw, capturedAt,
           CASE WHEN regexp_full_match(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?', 's')
                THEN CAST(try_strptime(substr(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%m/%d/%Y') AS DATE) END AS expires
    FROM postings
)
