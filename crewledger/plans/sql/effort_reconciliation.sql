WITH bookings AS (
    SELECT hours_per_week, copies,
           CASE WHEN proj_id IS NULL THEN 'null_project' WHEN copies = 0 THEN 'unknown_project'
                WHEN copies = 1 THEN 'matched' ELSE 'multiplied' END AS outcome
    FROM (
        SELECT *, (SELECT count(*) FROM projects p WHERE p.proj_id = a.proj_id) AS copies
        FROM assignments a
    )
)
SELECT outcome, count(copies) AS assignment_rows,
       count(copies) - count(hours_per_week) AS null_hours_rows,
       coalesce(sum(hours_per_week), 0)::BIGINT AS booked_hours,
       coalesce(sum(hours_per_week * copies), 0)::BIGINT AS reported_hours
FROM (VALUES ('null_project'), ('unknown_project'), ('matched'), ('multiplied')) o(outcome)
LEFT JOIN bookings USING (outcome)
GROUP BY outcome
