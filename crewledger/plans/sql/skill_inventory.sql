-- with: held_skills, experiences, loads
SELECT skill, count(*) AS employee_count, avg(experience) AS mean_experience,
       sum(booked_hours)::BIGINT AS booked_hours
FROM held_skills JOIN experiences USING (emp_id) JOIN loads USING (emp_id)
GROUP BY skill
