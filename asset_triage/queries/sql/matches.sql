SELECT * FROM reading_neighbours WHERE place = 1 AND matched_distance_ft <= 100
