-- Kaplan-Meier estimate of the days that vacancies stay open, per occupation group.
WITH dated AS (
    SELECT id, occupationalCategory, CAST(timezone('UTC', capturedAt) AS DATE) AS captured,
           CASE WHEN regexp_full_match(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?', 's')
                THEN CAST(try_strptime(substr(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%m/%d/%Y') AS DATE) END AS expires
    FROM postings
),
periods AS (
    SELECT id, min(captured) AS opens, max(captured) AS last, max(expires) AS expires, (SELECT max(captured) FROM dated) AS until
    FROM dated GROUP BY id
),
groups AS (
    SELECT DISTINCT id, substr(code, 1, 2) AS major_group
    FROM (SELECT id, trim(unnest(occupationalCategory), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS code FROM dated)
    WHERE regexp_full_match(code, '[0-9]{2}-[0-9]{4}(\.[0-9]{2})?')
),
lengths AS (
    SELECT major_group, coalesce(expires >= last AND expires <= until, false) AS did_end,
           CASE WHEN expires >= last AND expires <= until THEN expires - opens WHEN expires > until THEN until - opens ELSE last - opens END AS days
    FROM periods JOIN groups USING (id)
),
ends AS (
    SELECT e.major_group, e.days, (SELECT count(*) FROM lengths l WHERE l.major_group = e.major_group AND l.days >= e.days) AS at_risk, e.ended
    FROM (SELECT major_group, days, count(*) AS ended FROM lengths WHERE did_end GROUP BY ALL) e
)
SELECT major_group, days::INT AS days, at_risk, ended,
       (SELECT product(1 - b.ended / b.at_risk) FROM ends b WHERE b.major_group = a.major_group AND b.days <= a.days) AS survival
FROM ends a
