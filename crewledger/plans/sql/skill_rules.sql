-- with: held_skills
WITH RECURSIVE holdings AS (
    SELECT emp_id, []::VARCHAR[] AS skills, count(*) OVER () AS holders, count(*) OVER () AS skilled
    FROM held_skills GROUP BY emp_id
    UNION ALL
    SELECT * FROM (
        SELECT emp_id, list_append(skills, skill),
               count(*) OVER (PARTITION BY skills, skill) AS holders, skilled
        FROM holdings JOIN held_skills USING (emp_id)
        WHERE len(skills) < 4 AND skill > coalesce(skills[-1], '')
    ) WHERE holders >= 5 AND holders * 500 >= skilled
), sets AS (
    SELECT DISTINCT skills, holders FROM holdings WHERE len(skills) > 0
)
SELECT given.skills AS given_skills, implied_skill, whole.holders AS employee_count,
       whole.holders / given.holders AS confidence
FROM (SELECT *, unnest(skills) AS implied_skill FROM sets) whole
JOIN sets given ON given.skills = list_filter(whole.skills, lambda s: s <> implied_skill)
WHERE 2 * whole.holders >= given.holders
