-- with: csv_values
-- The branch offices' projects. Naming this step puts them in place of the projects table.
SELECT proj_id, proj_name, dept_id FROM csv_values WHERE folder = 'projects'
