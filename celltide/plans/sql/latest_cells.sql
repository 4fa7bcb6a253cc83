-- uses: newest_cells
SELECT * FROM newest_cells
