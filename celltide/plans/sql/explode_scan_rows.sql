-- uses: scanned_cells
SELECT * FROM scanned_cells
