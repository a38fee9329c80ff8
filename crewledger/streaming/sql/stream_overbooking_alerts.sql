SELECT emp_id, timezone('UTC', min(exported_at)) AS alert_at, min(so_far)::BIGINT AS hours_at_alert
FROM (
    SELECT emp_id, exported_at,
           sum(hours_per_week) OVER (PARTITION BY emp_id ORDER BY exported_at) AS so_far
    FROM assignments WHERE emp_id IS NOT NULL AND exported_at IS NOT NULL AND hours_per_week > 0
)
WHERE so_far > 40 GROUP BY emp_id
