-- with: employees, profiles
SELECT file_id, emp_id, full_name, phone_array, experience, skills FROM profiles
