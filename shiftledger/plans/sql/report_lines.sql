SELECT * FROM cleaned(stored_cells)
