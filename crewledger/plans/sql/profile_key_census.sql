-- with: profiles
SELECT json_key,
       CASE WHEN content IS NULL OR json_type(content) = 'NULL' THEN 'null'
            WHEN regexp_full_match(content::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN json_type(content) = 'DOUBLE' THEN 'fraction'
            WHEN json_type(content) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(content)) END AS value_type,
       count(*) AS row_count,
       count(*) / (SELECT count(last_of) FROM profiles) AS share_of_objects
FROM (
    SELECT unnest(map_keys(last_of)) AS json_key, unnest(map_values(last_of)) AS content
    FROM profiles
)
GROUP BY 1, 2
