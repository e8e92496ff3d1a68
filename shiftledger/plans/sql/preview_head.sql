SELECT * FROM sort_by_date WHERE row_no <= 10
