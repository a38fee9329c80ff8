-- with: known_projects, held_skills
SELECT proj_id, skill, count(DISTINCT emp_id) AS holder_count,
       coalesce(sum(hours_per_week), 0)::BIGINT AS holder_hours,
       CASE WHEN count(DISTINCT emp_id) = 1 THEN min(emp_id) END AS sole_emp_id
FROM known_projects JOIN assignments USING (proj_id) JOIN held_skills USING (emp_id)
GROUP BY proj_id, skill
