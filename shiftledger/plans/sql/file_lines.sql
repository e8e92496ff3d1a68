SELECT * FROM cleaned(file_records)
