SELECT DISTINCT emp_id, proj_id FROM assignments WHERE emp_id IS NOT NULL AND proj_id IS NOT NULL
