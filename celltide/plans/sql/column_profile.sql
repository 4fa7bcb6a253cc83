-- uses: newest_cells
SELECT tablename, family, qualifier, count(*) AS cells, count(*) / row_count AS fill_rate,
       count(*) - count(cell_value) AS null_values,
       count(DISTINCT cell_value) AS distinct_values,
       count(CASE WHEN regexp_full_match(cell_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                   AND isfinite(try_cast(cell_value AS DOUBLE))
                  THEN try_cast(cell_value AS DOUBLE) END) AS numeric_values,
       max(length(cell_value))::INTEGER AS max_length
FROM newest_cells
JOIN (SELECT tablename, count(DISTINCT rowkey) AS row_count FROM cell_versions GROUP BY tablename)
    USING (tablename)
GROUP BY tablename, family, qualifier, row_count
