-- uses: accepted_cells
SELECT * FROM accepted_cells
QUALIFY row_number() OVER (
    PARTITION BY tablename, rowkey, cell_name
    ORDER BY arrived_at DESC, msg_offset DESC, cell_value DESC NULLS LAST) = 1
