-- with: periods
WITH months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM (SELECT date_trunc('month', timezone('UTC', changed_at)) AS month FROM employee_updates)
)
SELECT dept_id, month::DATE AS month_start,
       count(*) FILTER (valid_from IS NULL OR valid_from < month) AS opening_headcount,
       count(*) FILTER (valid_from >= month) AS arrivals,
       count(*) FILTER (valid_to < month + INTERVAL 1 MONTH) AS departures,
       count(*) FILTER (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH) AS headcount
FROM periods JOIN months
  ON coalesce(valid_from, month) < month + INTERVAL 1 MONTH AND coalesce(valid_to, month) >= month
GROUP BY 1, 2
