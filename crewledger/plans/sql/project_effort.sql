-- with: effort
SELECT proj_id, proj_name, total_hours::BIGINT AS total_hours FROM effort ORDER BY place
