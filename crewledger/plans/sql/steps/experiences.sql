-- with: profiles
SELECT emp_id, max(experience) AS experience FROM profiles WHERE emp_id IS NOT NULL GROUP BY emp_id
