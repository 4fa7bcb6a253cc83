-- uses: accepted_cells
SELECT tablename, cell_name, ts, arrived_at, cell_value
FROM accepted_cells WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tablename, cell_name
    ORDER BY ts DESC, arrived_at DESC, msg_offset DESC, cell_value DESC NULLS LAST) = 1
