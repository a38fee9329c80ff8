-- with: phone_mentions
SELECT phone_digits, count(DISTINCT emp_id) AS employee_count, min(emp_id) AS first_emp_id,
       max(emp_id) AS last_emp_id
FROM phone_mentions GROUP BY phone_digits HAVING count(DISTINCT emp_id) > 1
