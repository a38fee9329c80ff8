-- with: staff
-- Every employee with everyone above them. A top is listed with a null superior.
WITH RECURSIVE lines AS (
    SELECT s.emp_id, m.emp_id AS superior
    FROM staff s LEFT JOIN staff m ON s.manager_id = m.emp_id AND s.emp_id <> m.emp_id
), above AS (
    SELECT emp_id, superior, true AS is_direct FROM lines
    UNION
    SELECT a.emp_id, l.superior, false FROM above a JOIN lines l ON a.superior = l.emp_id
)
SELECT emp_id, superior, bool_or(is_direct) AS is_direct FROM above GROUP BY emp_id, superior
