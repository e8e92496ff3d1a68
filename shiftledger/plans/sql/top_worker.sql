SELECT * EXCLUDE (place) FROM worker_ranking WHERE place = 1
