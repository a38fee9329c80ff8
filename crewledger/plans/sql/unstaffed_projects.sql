SELECT p.proj_id, p.proj_name,
       CASE WHEN p.proj_id IS NULL THEN 'null_id'
            WHEN count(a.proj_id) = 0 THEN 'no_assignments' ELSE 'no_hours' END AS reason,
       count(a.proj_id) AS assignment_count
FROM (SELECT DISTINCT proj_id, proj_name FROM projects) p
LEFT JOIN assignments a ON p.proj_id = a.proj_id
GROUP BY p.proj_id, p.proj_name
HAVING count(a.hours_per_week) = 0
