-- Distinct whole posting rows and their copies.
SELECT *, count(*) AS copies FROM postings GROUP BY ALL
