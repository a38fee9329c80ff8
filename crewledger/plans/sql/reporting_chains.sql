-- with: superiors
WITH tops AS (SELECT emp_id AS top_emp_id FROM superiors WHERE superior IS NULL AND is_direct)
SELECT emp_id,
       CASE WHEN count(top_emp_id) > 0 THEN 'ok' WHEN bool_or(superior = emp_id) THEN 'in_loop'
            ELSE 'under_loop' END AS chain_state,
       min(top_emp_id) AS top_emp_id,
       CASE WHEN count(top_emp_id) > 0 THEN count(superior)::INTEGER END AS depth
FROM superiors LEFT JOIN tops ON top_emp_id = coalesce(superior, emp_id)
GROUP BY emp_id
