-- with: staff, phone_mentions, held_skills
SELECT emp_id, coalesce(phones, []) AS phones, coalesce(skills, []) AS skills,
       coalesce(bookings, []) AS bookings
FROM staff
LEFT JOIN (
    SELECT emp_id, list_sort(list(DISTINCT phone_digits)) AS phones
    FROM phone_mentions GROUP BY emp_id
) USING (emp_id)
LEFT JOIN (
    SELECT emp_id, list_sort(list(skill)) AS skills FROM held_skills GROUP BY emp_id
) USING (emp_id)
LEFT JOIN (
    SELECT emp_id, list({'proj_id': proj_id, 'total_hours': hours} ORDER BY proj_id) AS bookings
    FROM (
        SELECT emp_id, proj_id, coalesce(sum(hours_per_week), 0)::BIGINT AS hours
        FROM assignments WHERE proj_id IS NOT NULL GROUP BY emp_id, proj_id
    ) GROUP BY emp_id
) USING (emp_id)
