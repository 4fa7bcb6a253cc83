-- uses: newest_cells
SELECT tablename, rowkey, family, qualifier, cell_value,
       CASE WHEN regexp_full_match(cell_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(cell_value AS DECIMAL(38, 18)) END AS value_decimal
FROM newest_cells WHERE starts_with(tablename, 'plant:rig')
