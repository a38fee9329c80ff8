-- with: profiles
SELECT emp_id, entry_no::INTEGER AS entry_no, json_extract_string(entry, '$.name') AS cert_name,
       TRY_CAST(regexp_extract(json_extract(entry, '$.year')::VARCHAR, '^-?[0-9]+$') AS INTEGER)
           AS cert_year
FROM (
    SELECT emp_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (SELECT emp_id, json_extract(last_of['certifications'], '$[*]') AS entries FROM profiles)
)
