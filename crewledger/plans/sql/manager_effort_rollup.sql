-- with: superiors, loads
SELECT s.superior AS emp_id, count(*) FILTER (s.is_direct) AS direct_reports,
       count(*) AS all_reports, (own.booked_hours + sum(below.booked_hours))::BIGINT AS team_hours
FROM superiors s
JOIN loads below ON s.emp_id = below.emp_id JOIN loads own ON s.superior = own.emp_id
WHERE s.superior IN (SELECT emp_id FROM superiors WHERE superior IS NULL)
GROUP BY s.superior, own.booked_hours
