SELECT * FROM file_lines WHERE layout = registered_layout
