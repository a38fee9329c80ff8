-- with: held_skills, experiences, loads
SELECT emp_id, experience, booked_hours, 40 - booked_hours AS free_hours
FROM experiences JOIN loads USING (emp_id)
WHERE experience >= 5 AND booked_hours < 40
  AND emp_id IN (SELECT emp_id FROM held_skills WHERE skill = 'sql')
  AND emp_id IN (SELECT emp_id FROM held_skills WHERE skill = 'python')
