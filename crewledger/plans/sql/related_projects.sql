-- with: members
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY proj_id) AS team_size FROM members)
SELECT proj_id,
       (row_number() OVER (PARTITION BY proj_id ORDER BY overlap DESC, related_proj_id))::INTEGER
           AS place,
       related_proj_id, shared_staff, overlap
FROM (
    SELECT a.proj_id, b.proj_id AS related_proj_id, count(*) AS shared_staff,
           count(*) / (a.team_size + b.team_size - count(*)) AS overlap
    FROM sized a JOIN sized b ON a.emp_id = b.emp_id AND a.proj_id <> b.proj_id
    GROUP BY a.proj_id, b.proj_id, a.team_size, b.team_size
)
QUALIFY place <= 5
