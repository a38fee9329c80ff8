-- with: profiles
SELECT emp_id, full_name, phone_numbers, profilejson, dept_id, manager_id, hire_date,
       CASE WHEN regexp_matches(profilejson, '\S')
            THEN {'experience': experience, 'skills': skills} END AS profile_parsed,
       experience, skills
FROM profiles
