-- Degree words not spelled exactly as a degree name.
SELECT word,
       CASE rtrim(lower(word), ' ') WHEN 'undergraduate' THEN 'Undergraduate'
            WHEN 'graduate' THEN 'Graduate' WHEN 'professional' THEN 'Professional' END AS matched_degree,
       count(*) AS rows, count(DISTINCT sid) AS items
FROM search_index
WHERE type = 'field_15' AND word NOT IN ('undergraduate', 'graduate', 'professional')
GROUP BY word
