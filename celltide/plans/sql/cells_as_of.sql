SELECT * FROM cell_versions WHERE written_at <= TIMESTAMP '2025-02-17'
QUALIFY row_number() OVER (
    PARTITION BY tablename, rowkey, family, qualifier
    ORDER BY written_at DESC, cell_value DESC NULLS LAST) = 1
