-- with: profiles
SELECT CASE WHEN profilejson IS NULL OR NOT regexp_matches(profilejson, '\S') THEN 'missing'
            WHEN document IS NULL THEN 'malformed' WHEN last_of IS NULL THEN 'not_object'
            ELSE 'object' END AS json_state,
       CASE WHEN last_of IS NULL THEN NULL
            WHEN NOT map_contains(last_of, 'experience') THEN 'absent'
            WHEN coalesce(json_type(last_of['experience']), 'NULL') = 'NULL' THEN 'null'
            WHEN experience IS NULL THEN 'wrong_type' ELSE 'ok' END AS experience_state,
       CASE WHEN last_of IS NULL THEN NULL
            WHEN NOT map_contains(last_of, 'skills') THEN 'absent'
            WHEN coalesce(json_type(last_of['skills']), 'NULL') = 'NULL' THEN 'null'
            WHEN skills IS NULL THEN 'wrong_type' ELSE 'ok' END AS skills_state,
       count(*) AS row_count
FROM profiles GROUP BY 1, 2, 3
