-- with: members
WITH RECURSIVE links AS (
    SELECT 'employee' AS node_type, emp_id AS node_id, 'project' AS to_type, proj_id AS to_id
    FROM members
    UNION ALL SELECT 'project', proj_id, 'employee', emp_id FROM members
), scores AS (
    SELECT 0 AS step, node_type, node_id, count(*) AS link_count, 1 / count(*) OVER () AS score,
           count(*) OVER () AS nodes
    FROM links GROUP BY node_type, node_id
    UNION ALL
    SELECT step + 1, to_type, to_id, count(*), 0.15 / nodes + 0.85 * sum(score / link_count), nodes
    FROM scores JOIN links USING (node_type, node_id)
    WHERE step < 20 GROUP BY step, to_type, to_id, nodes
)
SELECT node_type, node_id, link_count, score FROM scores WHERE step = 20
