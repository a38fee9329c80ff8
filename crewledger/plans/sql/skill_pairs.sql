-- with: held_skills
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY skill) AS holders FROM held_skills)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS employee_count,
       count(*) * (SELECT count(DISTINCT emp_id) FROM held_skills) / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b ON a.emp_id = b.emp_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.holders, b.holders HAVING count(*) >= 5
