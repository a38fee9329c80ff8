-- with: effort
SELECT place::INTEGER AS place, proj_id, proj_name, total_hours::BIGINT AS total_hours
FROM effort WHERE place <= 20
