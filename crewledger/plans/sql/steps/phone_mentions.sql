SELECT emp_id, place, piece, regexp_replace(piece, '[^0-9]', '', 'g') AS phone_digits
FROM (
    SELECT emp_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT emp_id, string_split(phone_numbers, '|') AS pieces FROM employees)
)
WHERE emp_id IS NOT NULL AND regexp_matches(piece, '[0-9]')
