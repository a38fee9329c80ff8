-- with: phone_mentions
SELECT emp_id, phone_digits, place::INTEGER AS first_place, trim(piece, ' ') AS as_written
FROM phone_mentions
QUALIFY row_number() OVER (PARTITION BY emp_id, phone_digits ORDER BY place, trim(piece, ' ')) = 1
