-- What each posting open on the last day of a month offered then.
WITH dated AS (
    SELECT id, occupationalCategory, CAST(timezone('UTC', capturedAt) AS DATE) AS captured,
           CASE WHEN regexp_full_match(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?', 's')
                THEN CAST(try_strptime(substr(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%m/%d/%Y') AS DATE) END AS expires
    FROM postings
),
periods AS (SELECT id, min(captured) AS opens, greatest(max(captured), max(expires)) AS closes FROM dated GROUP BY id),
days AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(captured)), date_trunc('month', max(captured)), INTERVAL 1 MONTH))) AS day FROM dated
),
captures AS (
    SELECT id, capturedAt,
           max(CASE WHEN skills IS NOT NULL THEN coalesce(array_to_string(list_filter(skills, lambda x: x IS NOT NULL), ' '), '') END) AS skills,
           max(baseSalary.minValue) AS min_pay, max(baseSalary.maxValue) AS max_pay, max(baseSalary.unitText) AS pay_unit,
           max(numberOfOpenings) AS openings, max(dateExpires) AS expires, max(url) AS url
    FROM postings GROUP BY id, capturedAt
),
compared AS (
    SELECT *, row_number() OVER w AS k,
           list_filter([
               CASE WHEN expires IS DISTINCT FROM lag(expires) OVER w THEN 'expires' END,
               CASE WHEN max_pay IS DISTINCT FROM lag(max_pay) OVER w THEN 'max_pay' END,
               CASE WHEN min_pay IS DISTINCT FROM lag(min_pay) OVER w THEN 'min_pay' END,
               CASE WHEN openings IS DISTINCT FROM lag(openings) OVER w THEN 'openings' END,
               CASE WHEN pay_unit IS DISTINCT FROM lag(pay_unit) OVER w THEN 'pay_unit' END,
               CASE WHEN skills IS DISTINCT FROM lag(skills) OVER w THEN 'skills' END,
               CASE WHEN url IS DISTINCT FROM lag(url) OVER w THEN 'url' END
           ], lambda x: x IS NOT NULL) AS differing
    FROM captures WINDOW w AS (PARTITION BY id ORDER BY capturedAt)
),
numbered AS (
    SELECT *, sum(CASE WHEN k = 1 OR len(differing) > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY capturedAt) AS version
    FROM compared
),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS captures,
           row_number() OVER (PARTITION BY id, version ORDER BY capturedAt) AS j
    FROM numbered
),
versions AS (
SELECT id, version::INT AS version, capturedAt AS valid_from, lead(capturedAt) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       captures, CASE WHEN version = 1 THEN [] ELSE differing END AS changed,
       skills, min_pay, max_pay, pay_unit, openings, expires, url
FROM firsts WHERE j = 1
)
SELECT day, id, version, skills, min_pay, max_pay, pay_unit, openings
FROM days JOIN periods ON opens <= day AND closes > day JOIN versions USING (id)
WHERE CAST(timezone('UTC', valid_from) AS DATE) <= day
QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY valid_from DESC) = 1
