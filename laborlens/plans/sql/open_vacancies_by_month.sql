-- Computing vacancies opened and closed in each month, and those open at its end.
WITH dated AS (
    SELECT id, occupationalCategory, CAST(timezone('UTC', capturedAt) AS DATE) AS captured,
           CASE WHEN regexp_full_match(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?', 's')
                THEN CAST(try_strptime(substr(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(dateExpires, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%m/%d/%Y') AS DATE) END AS expires
    FROM postings
),
vacancies AS (
    SELECT id, min(captured) AS opens, max(captured) AS last, greatest(max(captured), max(expires)) AS closes
    FROM dated GROUP BY id
    HAVING bool_or(contains(coalesce(array_to_string(list_filter(occupationalCategory, lambda x: x IS NOT NULL), ' '), ''), '15-11'))
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(opens)), date_trunc('month', max(last)), INTERVAL 1 MONTH))::DATE AS first_day
    FROM vacancies
)
SELECT strftime(first_day, '%Y-%m') AS month,
       count(*) FILTER (date_trunc('month', opens) = first_day) AS opened,
       count(*) FILTER (date_trunc('month', closes) = first_day) AS closed,
       count(*) FILTER (opens <= last_day(first_day) AND closes > last_day(first_day)) AS open_at_end
FROM months CROSS JOIN vacancies GROUP BY first_day
