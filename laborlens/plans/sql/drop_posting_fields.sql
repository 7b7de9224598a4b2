-- Postings without the 17 fields the skill jobs never read.
SELECT occupationalCategory, skills, capturedAt, feedMonth FROM postings
