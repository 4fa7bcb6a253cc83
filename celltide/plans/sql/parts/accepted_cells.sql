-- uses: accepted
SELECT * EXCLUDE (cells), unnest(json_keys(cells)) AS cell_name,
       unnest(json_extract_string(cells, '$.*')) AS cell_value
FROM accepted
