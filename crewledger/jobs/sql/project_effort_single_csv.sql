-- with: effort
SELECT proj_id, nullif(proj_name, '') AS proj_name, total_hours::BIGINT AS total_hours,
       place AS record_no
FROM effort
