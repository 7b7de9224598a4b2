-- Annual pay summary per occupation major group (lower median).
SELECT major_group, count(*) AS postings, avg(annual) AS mean_annual, min(annual) AS min_annual,
       max(annual) AS max_annual, quantile_disc(annual, 0.5) AS median_annual
FROM (
    SELECT CASE WHEN upper(trim(salaryCurrency, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'USD' AND baseSalary.minValue > 0 THEN
        baseSalary.minValue * CASE upper(trim(baseSalary.unitText, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
            WHEN 'YEAR' THEN 1.0 WHEN 'MONTH' THEN 12.0 WHEN 'WEEK' THEN 52.0
            WHEN 'HOUR' THEN 2080.0 WHEN 'HOURLY' THEN 2080.0 END::DOUBLE END AS annual,
           CASE WHEN list_filter(occupationalCategory, lambda x: x IS NOT NULL)[1] IS NOT NULL
                THEN substr(trim(list_filter(occupationalCategory, lambda x: x IS NOT NULL)[1], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 2) END AS major_group
    FROM postings
) WHERE annual IS NOT NULL GROUP BY major_group
