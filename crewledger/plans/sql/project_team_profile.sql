-- with: known_projects, members, experiences
SELECT proj_id, count(emp_id) AS team_size, count(experience) AS with_experience,
       avg(experience) AS mean_experience, median(experience::DOUBLE) AS median_experience,
       max(experience) AS max_experience
FROM known_projects LEFT JOIN (members JOIN experiences USING (emp_id)) USING (proj_id)
GROUP BY proj_id
