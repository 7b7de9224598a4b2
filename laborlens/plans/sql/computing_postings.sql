-- Computing postings that list at least one skill.
SELECT * FROM postings WHERE contains(coalesce(array_to_string(list_filter(occupationalCategory, lambda x: x IS NOT NULL), ' '), ''), '15-11') AND len(skills) > 0
