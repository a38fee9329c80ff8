-- with: profiles
SELECT emp_id, experience, experience_years FROM profiles
WHERE experience::VARCHAR IS DISTINCT FROM experience_years
