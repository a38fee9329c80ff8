-- Every employees row with its profile as JSON. first_of and last_of map each key of an object to
-- its first and its last value; experience and skills are the typed reading.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(profilejson) THEN profilejson::JSON
                   ELSE TRY_CAST(replace(profilejson, '''', '"') AS JSON) END AS document
    FROM employees
), members AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN json_keys(document) END AS keys,
           json_extract(document, '$.*') AS contents
    FROM documents
), objects AS (
    SELECT * EXCLUDE (keys, contents),
           map_from_entries(list_transform(list_distinct(keys), lambda k:
               (k, contents[list_position(keys, k)]))) AS first_of,
           map_from_entries(list_transform(list_distinct(keys), lambda k:
               (k, contents[-list_position(list_reverse(keys), k)]))) AS last_of
    FROM members
)
SELECT *,
       TRY_CAST(regexp_extract(last_of['experience']::VARCHAR, '^-?[0-9]+$') AS INTEGER)
           AS experience,
       CASE WHEN json_type(last_of['skills']) = 'ARRAY'
            THEN json_extract_string(last_of['skills'], '$[*]') END AS skills,
       json_extract_string(first_of['experience'], '$') AS experience_years,
       string_split(phone_numbers, '|') AS phone_array
FROM objects
