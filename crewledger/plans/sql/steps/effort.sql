-- The effort report, with each row's place in it.
SELECT proj_id, proj_name, sum(hours_per_week) AS total_hours,
       row_number() OVER (
           ORDER BY sum(hours_per_week) DESC NULLS LAST, proj_id, proj_name NULLS LAST
       ) AS place
FROM projects JOIN assignments USING (proj_id)
GROUP BY proj_id, proj_name
