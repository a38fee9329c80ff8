-- with: periods
SELECT emp_id, valid_from, valid_to, dept_id FROM periods
