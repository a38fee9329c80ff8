-- with: employees
SELECT * FROM employees
