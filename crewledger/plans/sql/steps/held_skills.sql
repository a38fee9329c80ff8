-- with: profiles
SELECT DISTINCT emp_id, lower(trim(element, ' ')) AS skill
FROM (SELECT emp_id, unnest(skills) AS element FROM profiles)
WHERE emp_id IS NOT NULL AND trim(element, ' ') <> ''
