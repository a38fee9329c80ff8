-- with: staff, phone_mentions
WITH RECURSIVE to_first AS (
    SELECT DISTINCT emp_id, min(emp_id) OVER (PARTITION BY phone_digits) AS linked
    FROM phone_mentions
), links AS (
    SELECT emp_id, linked FROM to_first UNION SELECT linked, emp_id FROM to_first
), reached AS (
    SELECT emp_id, emp_id AS member FROM staff
    UNION
    SELECT r.emp_id, l.linked FROM reached r JOIN links l ON r.member = l.emp_id
)
SELECT emp_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY emp_id
