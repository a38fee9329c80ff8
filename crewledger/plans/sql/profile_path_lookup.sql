-- with: profiles
SELECT emp_id, json_extract_string(first_of['education'], '$.degree') AS degree,
       json_extract_string(first_of['skills'], '$[0]') AS first_skill,
       json_extract_string(first_of['remote'], '$') AS remote,
       json_extract_string(first_of['languages'], '$') AS languages
FROM profiles
